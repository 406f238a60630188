SELECT event_id, stay_hours > 50 AS is_overstay
FROM $timed_stays
WHERE admission_time >= '2024-01-01'
