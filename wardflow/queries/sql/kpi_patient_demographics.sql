SELECT gender, count(*) FILTER (is_currently_admitted) AS total_patients
FROM $patient_facts
GROUP BY ALL
