-- The last report of each patient and admission time.
SELECT *, count(*) OVER (PARTITION BY patient_id, admission_time) AS report_count
FROM patient_events
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, admission_time ORDER BY event_id DESC) = 1
