WITH spans AS (
    SELECT hospital_id, admission_time::DATE AS came, discharge_time::DATE AS went FROM $timed_stays
),
calendar AS (
    SELECT hospital_id,
        unnest(generate_series(min(came), max(went), INTERVAL 1 DAY))::DATE AS flow_date
    FROM spans
    GROUP BY hospital_id
)
SELECT c.hospital_id, flow_date,
    count(*) FILTER (came = flow_date) AS admissions,
    count(*) FILTER (went = flow_date) AS discharges,
    count(*) FILTER (came <= flow_date AND went > flow_date) AS closing_census
FROM calendar c JOIN spans s ON c.hospital_id IS NOT DISTINCT FROM s.hospital_id
GROUP BY ALL
