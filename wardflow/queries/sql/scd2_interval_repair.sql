SELECT * REPLACE (
    lead(effective_from) OVER history AS effective_to,
    lead(effective_from) OVER history IS NULL AS is_current
)
FROM dim_patient
WHERE patient_id IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY effective_from, surrogate_key)
UNION ALL
SELECT * FROM dim_patient WHERE patient_id IS NULL
