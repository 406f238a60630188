SELECT event_id, patient_id, gender, department,
    least(admission_time, ingested_at) AS admission_time, discharge_time, bed_id, hospital_id,
    ingested_at, if(age <= 100, age, NULL) AS kept_age, coalesce(age > 100, false) AS age_repaired
FROM $payloads
