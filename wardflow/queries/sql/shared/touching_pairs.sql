-- Every two patients who shared a bed, or followed each other in it within two hours.
WITH stays AS $bed_stays
SELECT DISTINCT a.patient_id, b.patient_id AS other
FROM stays a JOIN stays b USING (hospital_id, bed_id)
WHERE a.admission_time <= b.discharge_time + INTERVAL 2 HOUR
    AND b.admission_time <= a.discharge_time + INTERVAL 2 HOUR
