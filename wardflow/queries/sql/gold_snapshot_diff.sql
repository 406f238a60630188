WITH first_run AS (
    SELECT * FROM patient_events
    WHERE ingested_at < $now - INTERVAL 7 DAY
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_time DESC, event_id DESC
    ) = 1
)
SELECT patient_id,
    CASE
        WHEN a.event_id IS NULL THEN 'added'
        WHEN a.admission_time <> b.admission_time THEN 'new_admission'
        WHEN (a.gender, a.age, a.department, a.hospital_id, a.bed_id, a.discharge_time)
            IS DISTINCT FROM
            (b.gender, b.age, b.department, b.hospital_id, b.bed_id, b.discharge_time)
            THEN 'corrected'
    END AS change_type,
    a.event_id AS old_event_id, b.event_id AS new_event_id,
    a.admission_time AS old_admission_time, b.admission_time AS new_admission_time
FROM $latest b LEFT JOIN first_run a USING (patient_id)
WHERE patient_id IS NOT NULL AND change_type IS NOT NULL
