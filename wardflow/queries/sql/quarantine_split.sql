SELECT * FROM (
    SELECT event_id, ingested_at,
        CASE
            WHEN regexp_full_match(coalesce(healthcare_event_payload, ''), '[ \t\r\n]*')
                THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN $wrong_type THEN 'wrong_type'
            WHEN patient_id IS NULL THEN 'no_patient'
        END AS reason,
        healthcare_event_payload
    FROM $payloads
)
WHERE reason IS NOT NULL
