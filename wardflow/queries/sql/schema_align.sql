SELECT patient_id, NULL::VARCHAR AS gender, age, department, admission_time, discharge_time,
    NULL::INTEGER AS bed_id, hospital_id
FROM $partner
