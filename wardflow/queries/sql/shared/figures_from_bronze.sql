-- The dashboard's figures by department and gender, straight from the payloads.
WITH patient_events AS (
    SELECT * REPLACE (least(admission_time, ingested_at) AS admission_time) FROM $payloads
)
SELECT department, gender, admitted_count AS patient_count, avg_treatment_duration, overstay_count
FROM $stream_kpi_refresh
