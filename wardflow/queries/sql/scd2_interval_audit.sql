WITH versions AS (
    SELECT *, lead(effective_from) OVER history AS next_from,
        $attributes = lag($attributes) OVER history AS repeats
    FROM dim_patient
    WHERE patient_id IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY effective_from, surrogate_key)
)
SELECT surrogate_key, 'gap' AS defect, patient_id FROM versions WHERE effective_to < next_from
UNION ALL
SELECT surrogate_key, 'overlap', patient_id FROM versions
WHERE coalesce(effective_to, 'infinity') > next_from
UNION ALL
SELECT surrogate_key, 'empty', patient_id FROM versions WHERE effective_to <= effective_from
UNION ALL
SELECT surrogate_key, 'wrong_flag', patient_id FROM versions
WHERE is_current = (effective_to IS NOT NULL)
UNION ALL
SELECT surrogate_key, 'no_change', patient_id FROM versions WHERE repeats
