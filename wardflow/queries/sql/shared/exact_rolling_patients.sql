WITH seen AS (
    SELECT department, admission_time::DATE AS seen_on, patient_id
    FROM patient_events
    WHERE patient_id IS NOT NULL
)
SELECT d.department, d.seen_on, count(*), count(DISTINCT patient_id)
FROM (SELECT DISTINCT department, seen_on FROM seen) d
JOIN seen s ON s.department IS NOT DISTINCT FROM d.department
    AND s.seen_on BETWEEN d.seen_on - 27 AND d.seen_on
GROUP BY ALL
