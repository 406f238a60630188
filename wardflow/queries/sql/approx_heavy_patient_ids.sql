SELECT patient_id, count(*) AS event_estimate, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM patient_events
WHERE patient_id IS NOT NULL
GROUP BY patient_id
QUALIFY event_estimate * 5000 >= total_events
