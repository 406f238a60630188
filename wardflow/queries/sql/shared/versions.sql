-- Numbered versions from the enclosing statement's `observed` attributes per patient and time.
SELECT patient_id, (row_number() OVER history)::INTEGER AS version_number, gender, age,
    effective_from, lead(effective_from) OVER history AS effective_to,
    lead(effective_from) OVER history IS NULL AS is_current
FROM (
    SELECT * FROM observed
    QUALIFY $attributes IS DISTINCT FROM
        lag($attributes) OVER (PARTITION BY patient_id ORDER BY effective_from)
)
WINDOW history AS (PARTITION BY patient_id ORDER BY effective_from)
