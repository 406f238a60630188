-- The rows of the enclosing statement's `raw`, with the typed fields of their payloads.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(healthcare_event_payload) THEN
        CASE WHEN json_type(healthcare_event_payload) = 'OBJECT' THEN healthcare_event_payload END
    END AS document
    FROM raw
),
fields AS (
    SELECT *,
        [CASE WHEN json_type(it) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN it ->> '$' END
         FOR it IN json_extract(document, ['patient_id', 'gender', 'department'])] AS texts,
        [CASE WHEN json_type(it) IN ('BIGINT', 'UBIGINT') THEN try_cast(it AS INTEGER) END
         FOR it IN json_extract(document, ['age', 'bed_id', 'hospital_id'])] AS numbers,
        [$iso_time
         FOR sent IN json_extract_string(document, ['admission_time', 'discharge_time'])] AS times
    FROM documents
)
SELECT * EXCLUDE (texts, numbers, times),
    texts[1] AS patient_id, texts[2] AS gender, numbers[1] AS age, texts[3] AS department,
    times[1] AS admission_time, times[2] AS discharge_time,
    numbers[2] AS bed_id, numbers[3] AS hospital_id
FROM fields
