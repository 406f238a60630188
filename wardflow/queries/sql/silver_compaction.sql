SELECT admission_time::DATE AS admission_date, count(*) AS row_count,
    count(DISTINCT patient_id) AS patient_count,
    min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM patient_events
GROUP BY ALL
