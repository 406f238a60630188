WITH fates AS (
    SELECT hospital_id,
        CASE
            WHEN patient_id IS NULL THEN 'no_patient'
            WHEN event_id NOT IN (SELECT event_id FROM $latest) THEN 'superseded'
            WHEN department IS NULL OR hospital_id IS NULL THEN 'no_ward'
            ELSE 'reported'
        END AS fate
    FROM patient_events
)
SELECT hospital_id, count(*) AS event_count,
    count(*) FILTER (fate = 'no_patient') AS no_patient,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'no_ward') AS no_ward,
    count(*) FILTER (fate = 'reported') AS reported
FROM fates
GROUP BY ALL
