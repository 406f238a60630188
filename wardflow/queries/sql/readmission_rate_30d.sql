WITH followed AS (
    SELECT *, lead(admission_time) OVER (PARTITION BY patient_id ORDER BY admission_time) AS back_at
    FROM $stays
)
SELECT hospital_id, department, count(*) AS discharges,
    count(*) FILTER (
        back_at > discharge_time + INTERVAL 6 HOUR AND back_at <= discharge_time + INTERVAL 720 HOUR
    ) AS readmissions,
    readmissions / discharges AS readmission_rate
FROM followed
WHERE discharge_time > admission_time AND discharge_time <= $now - INTERVAL 30 DAY
GROUP BY hospital_id, department
