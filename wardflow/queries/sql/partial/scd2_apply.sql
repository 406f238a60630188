WITH changed AS (FROM $changes WHERE record_hash IS DISTINCT FROM existing_hash)
SELECT surrogate_key AS stored_key, patient_id, d.gender, d.age, effective_from,
    if(is_current AND record_hash IS NOT NULL, $now, effective_to) AS effective_to,
    is_current AND record_hash IS NULL AS is_current
FROM dim_patient d LEFT JOIN changed USING (patient_id)
UNION ALL
SELECT NULL, patient_id, gender, age, $now, NULL, true FROM changed
