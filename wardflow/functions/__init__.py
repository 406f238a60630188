"""Column expressions shared by the jobs. All are Spark built-ins and run in the JVM."""
