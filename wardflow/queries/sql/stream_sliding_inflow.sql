WITH windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, admission_time) - to_hours(unnest([0, 6, 12, 18]))
        AS begins
    FROM patient_events
    WHERE patient_id IS NOT NULL
)
SELECT hospital_id, department, begins AS window_start, begins + INTERVAL 24 HOUR AS window_end,
    count(DISTINCT (patient_id, admission_time)) AS admissions
FROM windows
GROUP BY ALL
