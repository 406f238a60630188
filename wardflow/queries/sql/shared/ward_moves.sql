-- The stays in a named ward, whether each ended in a transfer, and where the patient went next.
SELECT hospital_id, department, stay_hours,
    lead(admission_time) OVER history
        BETWEEN discharge_time AND discharge_time + INTERVAL 6 HOUR AS moves,
    lead(hospital_id) OVER history AS next_hospital,
    lead(department) OVER history AS next_department
FROM $timed_stays
WHERE hospital_id IS NOT NULL AND department IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY admission_time)
