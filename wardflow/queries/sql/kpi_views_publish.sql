SELECT 'patient_volume_trend' AS view_name, NULL::VARCHAR AS department, admission_date, gender,
    patient_count::DOUBLE AS kpi_value
FROM $kpi_patient_volume_trend
UNION ALL SELECT 'bed_occupancy', NULL, NULL, * FROM $kpi_bed_occupancy
UNION ALL SELECT 'bed_turnover_rate', NULL, NULL, * FROM $kpi_bed_turnover_rate
UNION ALL SELECT 'patient_demographics', NULL, NULL, * FROM $kpi_patient_demographics
UNION ALL SELECT 'department_inflow', department, NULL, gender, patient_count
    FROM $kpi_department_inflow
UNION ALL SELECT 'overstay_patients', department, NULL, gender, overstay_count
    FROM $kpi_overstay_patients
UNION ALL SELECT unnest(['avg_treatment_duration', 'treatment_duration_summary']),
    department, NULL, gender, avg_treatment_duration
    FROM $kpi_avg_treatment_duration
