WITH moments AS (
    SELECT *, unnest(generate_series(
        date_trunc('hour', admission_time), least(discharge_time, $now), INTERVAL 1 HOUR
    )) AS census_time
    FROM $timed_stays
)
SELECT hospital_id, department, census_time, count(*) AS patients_present,
    count(*) FILTER (census_time > admission_time + INTERVAL 50 HOUR) AS overstaying
FROM moments
WHERE admission_time <= census_time AND census_time < discharge_time
GROUP BY ALL
