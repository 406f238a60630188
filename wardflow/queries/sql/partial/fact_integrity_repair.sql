SELECT fact_record_id, p.patient_id, coalesce(c.surrogate_key, p.surrogate_key) AS known_patient_sk,
    d.surrogate_key AS known_department_sk, admission_time, discharge_time, length_of_stay_hours,
    is_currently_admitted, bed_id
FROM fact_patient_operations
LEFT JOIN dim_patient p ON patient_sk = p.surrogate_key
LEFT JOIN $current_versions c ON p.patient_id = c.patient_id
LEFT JOIN dim_department d ON department_sk = d.surrogate_key
QUALIFY p.patient_id IS NULL OR row_number() OVER (
    PARTITION BY p.patient_id ORDER BY admission_time DESC, fact_record_id DESC
) = 1
