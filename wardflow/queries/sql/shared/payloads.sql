WITH raw AS (SELECT * FROM bronze_events) SELECT * FROM $parsed
