SELECT hospital_id, department, list(event_id ORDER BY event_id) FROM patient_events GROUP BY ALL
