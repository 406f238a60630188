SELECT event_id, patient_id, hospital_id, admission_time,
    max(admission_time) OVER (
        PARTITION BY hospital_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_admission
FROM patient_events
QUALIFY admission_time < newest_admission - INTERVAL 72 HOUR
