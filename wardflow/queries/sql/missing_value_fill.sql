WITH known AS (
    SELECT event_id,
        last_value(gender IGNORE NULLS) OVER history AS known_gender,
        last_value(age IGNORE NULLS) OVER history AS known_age
    FROM patient_events
    WHERE patient_id IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY event_id)
)
SELECT event_id, patient_id,
    coalesce(e.gender, known_gender) AS gender, coalesce(e.age, known_age) AS age,
    e.gender IS NULL AND known_gender IS NOT NULL AS gender_filled,
    e.age IS NULL AND known_age IS NOT NULL AS age_filled
FROM patient_events e LEFT JOIN known USING (event_id)
