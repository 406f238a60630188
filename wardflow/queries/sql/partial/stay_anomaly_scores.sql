SELECT event_id, patient_id, admission_time, hospital_id, department, age,
    $hours AS length_of_stay_hours
FROM $stays
