SELECT patient_id, record_hash, existing_hash, existing_key,
    CASE
        WHEN existing_key IS NULL THEN 'new'
        WHEN existing_hash = record_hash THEN 'unchanged'
        ELSE 'changed'
    END AS change_type
FROM $changes
