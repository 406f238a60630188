SELECT event_id, if(age BETWEEN 1 AND 100, age, NULL) AS valid_age
FROM $payloads
WHERE document IS NOT NULL
