SELECT department, gender, count(*) AS patient_count,
    count(*) FILTER ($admitted) AS admitted_count,
    count(*) FILTER ($hours > 50) AS overstay_count,
    avg($hours) AS avg_treatment_duration
FROM $latest
WHERE patient_id IS NOT NULL AND department IS NOT NULL AND hospital_id IS NOT NULL
GROUP BY ALL
