SELECT hospital_id, department, list(length_of_stay_hours ORDER BY length_of_stay_hours)
FROM fact_patient_operations JOIN dim_department ON department_sk = surrogate_key
WHERE length_of_stay_hours IS NOT NULL
GROUP BY ALL
