WITH reports AS (
    SELECT hospital_id, count(*) AS copies,
        (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 3.6e9 AS span_hours
    FROM patient_events
    WHERE patient_id IS NOT NULL
    GROUP BY
        patient_id, gender, age, department, admission_time, discharge_time, bed_id, hospital_id
)
SELECT hospital_id, count(*) AS reports, count(*) FILTER (copies > 1) AS retried_reports,
    sum(copies - 1)::BIGINT AS retries,
    avg(span_hours) FILTER (copies > 1) AS mean_span_hours,
    max(span_hours) FILTER (copies > 1) AS max_span_hours
FROM reports
GROUP BY ALL
