SELECT grouping(hospital_id, department, gender)::INTEGER AS rollup_level,
    hospital_id, department, gender, count(*) AS fact_count,
    count(*) FILTER (is_currently_admitted) AS admitted_count,
    count(*) FILTER (length_of_stay_hours > 50) AS overstay_count,
    avg(length_of_stay_hours) AS avg_treatment_duration,
    100 * avg(is_currently_admitted::INTEGER) FILTER (bed_id IS NOT NULL) AS bed_occupancy_percent,
    count(*) / nullif(count(DISTINCT (hospital_id, bed_id)) FILTER (bed_id IS NOT NULL), 0)
        AS bed_turnover_rate
FROM $ward_facts
GROUP BY CUBE (hospital_id, department, gender)
HAVING count(*) > 0
