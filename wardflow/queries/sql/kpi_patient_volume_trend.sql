SELECT admission_date, gender, count(*) AS patient_count FROM $patient_facts GROUP BY ALL
