SELECT patient_id, admission_time, event_id, hospital_id, department, bed_id, discharge_time,
    report_count, row_number() OVER (PARTITION BY patient_id ORDER BY admission_time)
        AS stay_number,
    admission_time = max(admission_time) OVER (PARTITION BY patient_id) AS is_latest,
    $hours AS length_of_stay_hours
FROM $stays
