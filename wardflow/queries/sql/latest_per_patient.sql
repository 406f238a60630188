SELECT patient_id, event_id, gender, age, department, admission_time, discharge_time, bed_id,
    hospital_id
FROM $latest
