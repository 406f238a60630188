SELECT department, gender, count(*) AS overstay_count
FROM $ward_facts
WHERE length_of_stay_hours > 50
GROUP BY ALL
