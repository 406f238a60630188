WITH stays AS $bed_stays
SELECT s.event_id, s.patient_id, hospital_id, bed_id, s.admission_time,
    count(*) AS conflicts, max(earlier.discharge_time) AS occupied_until
FROM stays s JOIN stays earlier USING (hospital_id, bed_id)
WHERE (earlier.admission_time, earlier.event_id) < (s.admission_time, s.event_id)
    AND earlier.discharge_time > s.admission_time
GROUP BY ALL
