WITH seen AS (
    SELECT *, unnest(generate_series((ingested_at::DATE + 1)::TIMESTAMP, $now, INTERVAL 1 DAY))
        AS night
    FROM patient_events
    WHERE patient_id IS NOT NULL
),
facts AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, night ORDER BY admission_time DESC, event_id DESC
    ) = 1
)
SELECT department, night::DATE AS report_date, count(*) AS patient_count,
    count(*) FILTER (discharge_time > night) AS admitted_count,
    count(*) FILTER ($hours > 50) AS overstay_count
FROM facts
WHERE department IS NOT NULL AND hospital_id IS NOT NULL
GROUP BY ALL
