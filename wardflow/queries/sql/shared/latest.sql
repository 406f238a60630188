-- Each patient's latest admission; the rows without an id count as one patient.
SELECT * FROM patient_events
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY admission_time DESC, event_id DESC) = 1
