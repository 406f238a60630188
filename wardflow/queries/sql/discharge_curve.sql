WITH hours AS (
    SELECT department, stay_hour,
        count(*) FILTER (NOT is_present) AS discharged, count(*) FILTER (is_present) AS present,
        count(*) FILTER (discharge_time IS NULL) AS without_discharge,
        (sum(count(*)) OVER (PARTITION BY department ORDER BY stay_hour DESC))::BIGINT AS at_risk
    FROM $begun_stays
    GROUP BY department, stay_hour
)
SELECT h.*,
    product(1 - o.discharged / o.at_risk) FILTER (o.stay_hour <= h.stay_hour) AS share_remaining,
    1 - product(1 - o.discharged / o.at_risk) FILTER (o.stay_hour - h.stay_hour BETWEEN 0 AND 23)
        AS chance_of_leaving
FROM hours h JOIN hours o ON h.department IS NOT DISTINCT FROM o.department
GROUP BY ALL
