-- Each identified patient's latest attributes beside those of the current stored version.
SELECT incoming.*, stored.* EXCLUDE (patient_id)
FROM (SELECT patient_id, gender, age, sha256($attributes) AS record_hash FROM $latest) incoming
LEFT JOIN (
    SELECT patient_id, sha256($attributes) AS existing_hash, surrogate_key AS existing_key
    FROM $current_versions
) stored USING (patient_id)
WHERE patient_id IS NOT NULL
