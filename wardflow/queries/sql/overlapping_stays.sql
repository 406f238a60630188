WITH compared AS (
    SELECT *, max({'ends': discharge_time, 'id': event_id, 'site': hospital_id}) OVER (
        PARTITION BY patient_id ORDER BY admission_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS other
    FROM $timed_stays
)
SELECT event_id, patient_id, admission_time, hospital_id,
    other.id AS other_event_id, other.site AS other_hospital_id,
    (epoch_us(least(discharge_time, other.ends)) - epoch_us(admission_time)) / 3.6e9
        AS overlap_hours
FROM compared
WHERE admission_time < other.ends
