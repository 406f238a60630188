SELECT min(event_id) AS event_id, patient_id, gender, age, department, admission_time,
    discharge_time, bed_id, hospital_id, min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM patient_events
GROUP BY ALL
