WITH marked AS (
    SELECT *, admission_time > INTERVAL 6 HOUR + max(discharge_time) OVER (
        PARTITION BY patient_id ORDER BY admission_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS follows_break
    FROM $timed_stays
),
numbered AS (
    SELECT *,
        count(*) FILTER (follows_break) OVER (PARTITION BY patient_id ORDER BY admission_time) AS n
    FROM marked
)
SELECT patient_id, min(admission_time) AS episode_start, max(discharge_time) AS episode_end,
    count(*) AS stay_count, count(DISTINCT hospital_id) AS hospital_count,
    first(department ORDER BY admission_time) AS first_department,
    last(department ORDER BY admission_time) AS last_department
FROM numbered
GROUP BY patient_id, n
