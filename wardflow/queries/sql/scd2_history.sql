WITH observed AS (SELECT patient_id, gender, age, admission_time AS effective_from FROM $stays)
SELECT * FROM $versions
