SELECT patient_id, admission_time, admission_time + INTERVAL 50 HOUR AS due_time,
    hospital_id, department, discharge_time,
    CASE
        WHEN discharge_time IS NULL THEN 'no_discharge'
        WHEN discharge_time > $now THEN 'admitted'
        ELSE 'discharged'
    END AS status
FROM $stays
WHERE due_time < $now AND (discharge_time IS NULL OR discharge_time > due_time)
