SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS event_count,
    count(*) FILTER (document IS NULL) AS unparseable,
    count(*) FILTER (age > 100) AS age_over_100,
    count(*) FILTER (admission_time > ingested_at) AS future_admission,
    10 * unparseable > event_count AS is_alert
FROM $payloads
GROUP BY hour_start
