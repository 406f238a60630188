WITH compared AS (
    SELECT *, avg(stay_hours) OVER (
        PARTITION BY department, CASE WHEN age BETWEEN 1 AND 100 THEN age // 10 END
    ) AS peer_hours
    FROM $timed_stays
)
SELECT hospital_id, count(*) AS stay_count, sum(stay_hours) AS observed_hours,
    sum(peer_hours) AS expected_hours, observed_hours / nullif(expected_hours, 0) AS stay_index
FROM compared
GROUP BY hospital_id
