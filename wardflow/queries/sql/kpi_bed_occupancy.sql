SELECT gender,
    100 * avg(is_currently_admitted::INTEGER) FILTER (bed_id IS NOT NULL) AS bed_occupancy_percent
FROM $patient_facts
GROUP BY ALL
