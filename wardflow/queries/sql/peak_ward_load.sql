WITH moves AS (
    SELECT hospital_id, department,
        unnest([admission_time, discharge_time]) AS moment, unnest([1, -1]) AS change
    FROM $timed_stays
),
loads AS (
    SELECT *, sum(change) OVER (PARTITION BY hospital_id, department ORDER BY moment) AS present
    FROM moves
)
SELECT hospital_id, department, count(*) // 2 AS stay_count, max(present)::BIGINT AS peak_patients,
    first(moment ORDER BY present DESC, moment) AS peak_time
FROM loads
GROUP BY ALL
