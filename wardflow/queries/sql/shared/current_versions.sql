SELECT * FROM dim_patient
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY surrogate_key DESC) = 1
