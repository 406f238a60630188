SELECT hospital_id,
    (row_number() OVER (
        PARTITION BY hospital_id ORDER BY length_of_stay_hours DESC, fact_record_id
    ))::INTEGER AS list_rank,
    fact_record_id, patient_id, department, bed_id, admission_time, length_of_stay_hours
FROM $ward_facts
WHERE is_currently_admitted AND length_of_stay_hours > 50
QUALIFY list_rank <= 10
