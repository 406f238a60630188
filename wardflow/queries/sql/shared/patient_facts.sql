SELECT f.*, patient_id, gender, age
FROM fact_patient_operations f JOIN dim_patient ON patient_sk = surrogate_key
