SELECT * FROM $current_versions WHERE patient_id IS NOT NULL
