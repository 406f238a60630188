SELECT patient_id, if(patient_id IS NULL, NULL, gender) AS gender,
    if(patient_id IS NULL, NULL, age) AS age, department, hospital_id,
    admission_time, discharge_time, admission_time::DATE AS admission_date,
    length_of_stay_hours, is_currently_admitted, bed_id, $now AS record_ingestion_timestamp
FROM $resolved_latest
