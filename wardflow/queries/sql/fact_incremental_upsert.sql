WITH stored AS (
    SELECT f.*, patient_id
    FROM fact_patient_operations f LEFT JOIN dim_patient ON patient_sk = surrogate_key
),
merged AS (
    SELECT fact_record_id AS stored_fact_id, patient_id,
        CASE
            WHEN fact_record_id IS NULL THEN 'inserted'
            WHEN e.admission_time >= s.admission_time THEN 'updated'
            ELSE 'kept'
        END AS merge_action,
        if(merge_action = 'kept', s.admission_time, e.admission_time) AS admission_time,
        if(merge_action = 'kept', s.discharge_time, e.discharge_time) AS discharge_time,
        if(merge_action = 'kept', s.bed_id, e.bed_id) AS bed_id
    FROM stored s FULL JOIN (FROM $latest WHERE patient_id IS NOT NULL) e USING (patient_id)
)
SELECT *, $hours AS length_of_stay_hours, $admitted AS is_currently_admitted FROM merged
