SELECT event_id, stay_hours AS actual_hours FROM $timed_stays WHERE admission_time >= '2024-01-01'
