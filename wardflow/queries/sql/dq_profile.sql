SELECT hospital_id, department, count(*) AS event_count,
    count(*) FILTER (document IS NULL) AS unparseable,
    count(*) FILTER (patient_id IS NULL) AS no_patient,
    count(*) FILTER (admission_time IS NULL) AS no_admission,
    count(*) FILTER (admission_time > ingested_at) AS future_admission,
    count(*) FILTER (age > 100) AS age_over_100,
    count(*) FILTER (age IS NULL OR age < 1) AS age_missing_or_low,
    count(*) FILTER (discharge_time IS NULL) AS no_discharge,
    count(*) FILTER (discharge_time < admission_time) AS discharge_before_admission
FROM $payloads
GROUP BY ALL
