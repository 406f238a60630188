SELECT gender, count(*) / nullif(count(DISTINCT bed_id), 0) AS bed_turnover_rate
FROM $patient_facts
GROUP BY ALL
