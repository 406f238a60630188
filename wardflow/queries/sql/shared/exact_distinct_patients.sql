SELECT ['hospital_month', 'hospital', 'month', 'all'][1 + grouping(hospital_id, first_day)],
    hospital_id, first_day, count(*), count(DISTINCT patient_id)
FROM (SELECT *, date_trunc('month', admission_time)::DATE AS first_day FROM patient_events)
WHERE patient_id IS NOT NULL
GROUP BY CUBE (hospital_id, first_day)
