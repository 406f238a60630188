SELECT hospital_id, s.department, count(*) AS patients_present,
    count(*) FILTER (discharge_time IS NULL) AS without_discharge,
    count(*) FILTER (discharge_time <= $now + INTERVAL 24 HOUR) AS planned_discharges,
    sum(chance_of_leaving) AS expected_discharges
FROM $begun_stays s
JOIN $discharge_curve c
    ON s.department IS NOT DISTINCT FROM c.department AND s.stay_hour = c.stay_hour
WHERE is_present
GROUP BY ALL
