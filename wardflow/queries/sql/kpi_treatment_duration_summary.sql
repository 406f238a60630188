SELECT * FROM $kpi_avg_treatment_duration
