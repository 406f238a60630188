SELECT department, hospital_id, surrogate_key AS stored_key, false AS is_new FROM dim_department
UNION ALL
SELECT *, NULL, true
FROM (
    SELECT department, hospital_id FROM $latest
    EXCEPT
    SELECT department, hospital_id FROM dim_department
)
