SELECT * FROM $timed_stays WHERE hospital_id IS NOT NULL AND bed_id IS NOT NULL
