WITH moves AS (
    SELECT department AS from_department, lead(department) OVER history AS to_department,
        hospital_id <> lead(hospital_id) OVER history AS changes_hospital,
        (epoch_us(lead(admission_time) OVER history) - epoch_us(discharge_time)) / 6e7 AS wait
    FROM $timed_stays
    WINDOW history AS (PARTITION BY patient_id ORDER BY admission_time)
)
SELECT from_department, to_department, count(*) AS transfers,
    count(*) FILTER (changes_hospital) AS between_hospitals,
    count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share,
    avg(wait) AS mean_wait_minutes
FROM moves
WHERE wait BETWEEN 0 AND 360
GROUP BY from_department, to_department
