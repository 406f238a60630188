WITH announcements AS (
    SELECT patient_id, admission_time, first(discharge_time ORDER BY event_id) AS announced
    FROM patient_events
    WHERE discharge_time IS NOT NULL
    GROUP BY ALL
),
errors AS (
    SELECT *, nullif(epoch_us(discharge_time) - epoch_us(announced), 0) / 3600000000 AS hours_late
    FROM $stays JOIN announcements USING (patient_id, admission_time)
    WHERE discharge_time IS NOT NULL
)
SELECT hospital_id, department, count(*) AS stay_count, count(hours_late) AS revised_count,
    avg(hours_late) AS mean_error_hours, avg(abs(hours_late)) AS mean_absolute_error_hours
FROM errors
GROUP BY ALL
