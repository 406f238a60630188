SELECT patient_id, event_id, coalesce(gender, 'NA') AS gender, age, department, hospital_id,
    admission_time, discharge_time, bed_id, length_of_stay_hours, is_currently_admitted
FROM $resolved_latest
WHERE patient_id IS NOT NULL
