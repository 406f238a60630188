SELECT min(event_id) AS event_id, patient_id, gender, CASE WHEN age <= 100 THEN age END AS age,
    department, admission_time, discharge_time, bed_id, hospital_id
FROM $payloads
WHERE patient_id IS NOT NULL AND admission_time <= ingested_at
GROUP BY ALL
