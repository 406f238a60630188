WITH cells AS (
    SELECT 'dim_patient' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_patient)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_department', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_department)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_patient_operations', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_patient_operations)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
),
widths(column_name, width) AS (VALUES ('patient_id', 50), ('gender', 10), ('department', 200))
SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (content IS NULL) AS null_count,
    count(*) FILTER (length(content) > width) AS too_long_count
FROM cells LEFT JOIN widths USING (column_name)
GROUP BY ALL
