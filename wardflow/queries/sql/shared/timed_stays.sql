SELECT *, $hours AS stay_hours FROM $stays WHERE discharge_time > admission_time
