WITH spellings AS (
    SELECT column_name, spelling, count(*) AS event_count
    FROM (UNPIVOT patient_events ON gender, department INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
SELECT *, nullif(first_value(trim(spelling, ' ')) OVER alike, '') AS standard
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, strip_accents(lower(trim(spelling, ' ')))
    ORDER BY event_count DESC, spelling
)
