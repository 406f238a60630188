SELECT e.patient_id, if(kept.is_current, kept.gender, c.gender) AS gender, c.age,
    if(e.patient_id IS NULL, NULL, coalesce(kept.effective_from, $now)) AS effective_from,
    department, hospital_id, admission_time, discharge_time,
    length_of_stay_hours, is_currently_admitted, bed_id
FROM $resolved_latest e
LEFT JOIN $changes c USING (patient_id)
LEFT JOIN dim_patient kept ON surrogate_key = existing_key AND record_hash = existing_hash
