SELECT department, gender, count(*) FILTER (is_currently_admitted) AS patient_count
FROM $ward_facts
GROUP BY ALL
