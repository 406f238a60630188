SELECT department, date_trunc('month', admission_time)::DATE AS admission_month,
    count(*) AS stay_count,
    quantile_cont(stay_hours, 0.5) AS p50_hours,
    quantile_cont(stay_hours, 0.9) AS p90_hours,
    quantile_cont(stay_hours, 0.99) AS p99_hours,
    max(stay_hours) AS max_hours
FROM $timed_stays
GROUP BY ALL
