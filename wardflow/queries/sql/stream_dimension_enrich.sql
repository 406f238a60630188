SELECT event_id, patient_id, p.surrogate_key AS patient_sk, d.surrogate_key AS department_sk,
    patient_sk IS NOT NULL AND department_sk IS NOT NULL AS is_resolved
FROM patient_events
LEFT JOIN $current_versions p USING (patient_id)
LEFT JOIN dim_department d USING (department, hospital_id)
