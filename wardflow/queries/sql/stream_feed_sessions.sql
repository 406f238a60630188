WITH marked AS (
    SELECT *, ingested_at - lag(ingested_at) OVER (
        PARTITION BY hospital_id ORDER BY ingested_at
    ) > INTERVAL 2 HOUR AS ends_silence
    FROM patient_events
),
numbered AS (
    SELECT *,
        count(*) FILTER (ends_silence) OVER (PARTITION BY hospital_id ORDER BY ingested_at) AS n
    FROM marked
)
SELECT hospital_id, min(ingested_at) AS session_start, max(ingested_at) AS last_event_time,
    count(*) AS event_count
FROM numbered
GROUP BY hospital_id, n
