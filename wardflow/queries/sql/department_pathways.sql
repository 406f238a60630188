WITH neighbours AS (
    SELECT *, lag(department) OVER history AS from_department,
        lead(department) OVER history AS to_department,
        lag(discharge_time) OVER history AS left_before,
        lead(admission_time) OVER history AS next_admission
    FROM $timed_stays
    WINDOW history AS (PARTITION BY patient_id ORDER BY admission_time)
)
SELECT from_department, department AS via_department, to_department,
    count(*) AS stay_count, avg(stay_hours) AS mean_hours,
    coalesce(from_department = to_department AND department <> to_department, false)
        AS is_bounce_back
FROM neighbours
WHERE admission_time BETWEEN left_before AND left_before + INTERVAL 6 HOUR
    AND next_admission BETWEEN discharge_time AND discharge_time + INTERVAL 6 HOUR
GROUP BY from_department, department, to_department
