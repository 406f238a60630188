SELECT patient_id, p.surrogate_key AS patient_sk, d.surrogate_key AS department_sk,
    admission_time, discharge_time, admission_time::DATE AS admission_date,
    $hours AS length_of_stay_hours, $admitted AS is_currently_admitted, bed_id
FROM $latest e
LEFT JOIN $current_versions p USING (patient_id)
LEFT JOIN dim_department d USING (department, hospital_id)
