-- Of 672 hours, 33 may be short of beds, so the 34th busiest must be covered.
SELECT hospital_id, department, sum(patients_present) / 672 AS mean_patients,
    max(patients_present) AS peak_patients,
    coalesce(list(patients_present ORDER BY patients_present DESC)[34], 0) AS beds_needed
FROM $hourly_ward_census
WHERE census_time > $now - INTERVAL 28 DAY
GROUP BY ALL
