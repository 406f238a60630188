WITH arrivals AS (
    SELECT department, 24 * (isodow(admission_time) - 1) + hour(admission_time) AS slot, 1 AS n
    FROM $stays
),
blanks AS (SELECT department, unnest(range(168)), 0 FROM (SELECT DISTINCT department FROM arrivals))
SELECT department, (slot // 24 + 1)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS hour_of_day,
    sum(n)::BIGINT AS admissions, sum(n) / sum(sum(n)) OVER (PARTITION BY department) AS share
FROM (FROM arrivals UNION ALL FROM blanks)
GROUP BY department, slot
