WITH reports AS (
    SELECT hospital_id, admission_time::DATE AS admission_date,
        $now::DATE - admission_date - 1 AS days_waited, ingested_at::DATE - admission_date AS delay
    FROM patient_events
    WHERE patient_id IS NOT NULL AND ingested_at < $now
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_time ORDER BY ingested_at, event_id
    ) = 1
),
days AS (
    SELECT hospital_id, lag, count(*) FILTER (days_waited = lag) AS reported_admissions,
        avg((delay <= lag)::INTEGER) FILTER (days_waited >= 14) AS completeness
    FROM reports, range(14) AS lags(lag)
    WHERE days_waited >= 0
    GROUP BY hospital_id, lag
)
SELECT hospital_id, $now::DATE - lag::INTEGER - 1 AS admission_date, reported_admissions,
    completeness,
    reported_admissions + coalesce(missing * (reported_admissions + missing * usual), 0)
        AS estimated_admissions
FROM (
    SELECT *, 1 - completeness AS missing,
        sum(reported_admissions) OVER own / nullif(sum(completeness) OVER own, 0) AS usual
    FROM days
    WINDOW own AS (PARTITION BY hospital_id)
)
