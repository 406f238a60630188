SELECT hospital_id, bed_id, event_id, patient_id, department, admission_time, discharge_time,
    $admitted AS is_occupied
FROM patient_events
WHERE hospital_id IS NOT NULL AND bed_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hospital_id, bed_id ORDER BY admission_time DESC, event_id DESC
) = 1
