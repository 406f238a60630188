WITH nights AS (
    SELECT DISTINCT patient_id, (ingested_at::DATE + 1)::TIMESTAMP AS effective_from
    FROM patient_events
),
observed AS (
    SELECT patient_id, gender, age, effective_from
    FROM nights JOIN patient_events USING (patient_id)
    WHERE ingested_at < effective_from
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, effective_from ORDER BY admission_time DESC, event_id DESC
    ) = 1
)
SELECT * FROM $versions
