SELECT patient_id,
    (SELECT coalesce(max(surrogate_key), 0) FROM dim_patient)
    + row_number() OVER (ORDER BY patient_id) AS surrogate_key
FROM (SELECT patient_id FROM patient_events EXCEPT SELECT patient_id FROM dim_patient)
WHERE patient_id IS NOT NULL
