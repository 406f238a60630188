WITH requests AS (
    SELECT DISTINCT substr(lower(patient_id), unnest(range(1, length(patient_id))), 36) AS uuid
    FROM partner_events
),
texts AS (
    SELECT 'bronze_events' AS table_name, event_id AS row_id, healthcare_event_payload AS text
    FROM bronze_events
    UNION ALL SELECT 'patient_events', event_id, patient_id FROM patient_events
    UNION ALL SELECT 'dim_patient', surrogate_key, patient_id FROM dim_patient
),
named AS (
    SELECT DISTINCT table_name, row_id
    FROM (SELECT *, lower(text) AS lowered FROM texts)
    JOIN (FROM requests WHERE uuid ~ '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        ON contains(lowered, uuid)
)
FROM named
UNION ALL
SELECT 'fact_patient_operations', fact_record_id
FROM fact_patient_operations
WHERE patient_sk IN (SELECT row_id FROM named WHERE table_name = 'dim_patient')
