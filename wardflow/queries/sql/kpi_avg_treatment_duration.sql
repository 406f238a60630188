SELECT department, gender, avg(length_of_stay_hours) AS avg_treatment_duration
FROM $ward_facts
GROUP BY ALL
