SELECT patient_id, avg(age) FILTER (age BETWEEN 1 AND 100) AS mean_age,
    count(*) AS stay_count, avg(stay_hours) AS mean_hours
FROM $timed_stays
GROUP BY ALL
HAVING mean_age IS NOT NULL
