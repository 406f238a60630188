WITH facts AS (SELECT * FROM fact_patient_operations),
patients AS (
    SELECT count(*) FILTER (is_current) AS current_rows
    FROM dim_patient
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT 'patient_rows' AS check_name, count(*) AS row_count FROM dim_patient
UNION ALL SELECT 'department_rows', count(*) FROM dim_department
UNION ALL SELECT 'fact_rows', count(*) FROM facts
UNION ALL SELECT 'null_patient_sk', count(*) FROM facts WHERE patient_sk IS NULL
UNION ALL SELECT 'null_department_sk', count(*) FROM facts WHERE department_sk IS NULL
UNION ALL SELECT 'orphan_patient_sk', count(patient_sk)
    FROM facts ANTI JOIN dim_patient ON patient_sk = surrogate_key
UNION ALL SELECT 'orphan_department_sk', count(department_sk)
    FROM facts ANTI JOIN dim_department ON department_sk = surrogate_key
UNION ALL SELECT 'closed_patient_sk', count(*)
    FROM facts JOIN dim_patient ON patient_sk = surrogate_key WHERE NOT is_current
UNION ALL SELECT 'no_current_version', count(*) FROM patients WHERE current_rows = 0
UNION ALL SELECT 'many_current_versions', count(*) FROM patients WHERE current_rows > 1
UNION ALL SELECT 'many_facts', count(patient_id)
    FROM (SELECT patient_id FROM $patient_facts GROUP BY patient_id HAVING count(*) > 1)
UNION ALL SELECT 'negative_stay', count(*) FROM facts WHERE length_of_stay_hours < 0
