SELECT department, CASE WHEN age BETWEEN 1 AND 100 THEN age // 10 * 10 END AS age_band,
    count(*) AS patient_count, count(*) FILTER (is_currently_admitted) AS admitted_count,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share,
    avg(length_of_stay_hours) AS avg_treatment_duration
FROM $ward_facts
GROUP BY department, age_band
