"""Hospital patient flow on PySpark: from raw admission messages to a star schema and reports."""

__version__ = "0.1.0"
