SELECT fact_record_id, own.patient_id, v.surrogate_key AS valid_sk, v.gender, v.age,
    coalesce(v.surrogate_key <> patient_sk, false) AS differs
FROM fact_patient_operations
LEFT JOIN dim_patient own ON own.surrogate_key = patient_sk
LEFT JOIN dim_patient v
    ON v.patient_id = own.patient_id
    AND v.effective_from <= admission_time
    AND coalesce(v.effective_to, 'infinity') > admission_time
QUALIFY row_number() OVER (
    PARTITION BY fact_record_id ORDER BY v.effective_from DESC, v.surrogate_key DESC
) = 1
