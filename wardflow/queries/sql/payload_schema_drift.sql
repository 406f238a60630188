SELECT field_name,
    CASE json_type(document -> field_name)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'decimal'
        ELSE lower(coalesce(json_type(document -> field_name), 'null'))
    END AS json_type,
    count(*) AS event_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    field_name IN (
        'patient_id', 'gender', 'age', 'department',
        'admission_time', 'discharge_time', 'bed_id', 'hospital_id'
    ) AS is_declared
FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field_name FROM $payloads)
GROUP BY ALL
