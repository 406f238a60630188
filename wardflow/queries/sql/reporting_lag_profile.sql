WITH first_reports AS (
    SELECT hospital_id, (epoch_us(ingested_at) - epoch_us(admission_time)) / 3.6e9 AS lag_hours
    FROM patient_events
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_time ORDER BY ingested_at, event_id
    ) = 1
)
SELECT hospital_id, count(*) AS admissions,
    count(*) FILTER (lag_hours <= 0) AS no_lag,
    count(*) FILTER (lag_hours > 0 AND lag_hours <= 1) AS within_1h,
    count(*) FILTER (lag_hours > 1 AND lag_hours <= 72) AS within_72h,
    count(*) FILTER (lag_hours > 72) AS over_72h,
    avg(lag_hours) FILTER (lag_hours > 0) AS mean_lag_hours,
    max(lag_hours) FILTER (lag_hours > 0) AS max_lag_hours
FROM first_reports
GROUP BY ALL
