SELECT 'dim_patient' AS table_name, count(*) AS row_count FROM dim_patient
UNION ALL SELECT 'dim_department', count(*) FROM dim_department
UNION ALL SELECT 'fact_patient_operations', count(*) FROM fact_patient_operations
