SELECT patient_id, admission_time, hospital_id, department,
    lag(discharge_time) OVER history AS previous_discharge_time,
    lag(hospital_id) OVER history AS previous_hospital_id
FROM $stays
WINDOW history AS (PARTITION BY patient_id ORDER BY admission_time)
QUALIFY admission_time > previous_discharge_time + INTERVAL 6 HOUR
    AND admission_time <= previous_discharge_time + INTERVAL 72 HOUR
