SELECT f.*, department, hospital_id
FROM $patient_facts f JOIN dim_department ON department_sk = surrogate_key
