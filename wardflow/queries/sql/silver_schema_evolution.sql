SELECT * FROM patient_events UNION ALL BY NAME SELECT * FROM $partner
