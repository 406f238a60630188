WITH latest AS (
    SELECT *, $attributes AS tracked, $hours AS hours, discharge_time > run_time AS admitted
    FROM patient_events, (VALUES ($now - INTERVAL 7 DAY), ($now)) AS runs(run_time)
    WHERE patient_id IS NOT NULL AND (ingested_at < run_time OR run_time = $now)
    QUALIFY row_number() OVER (
        PARTITION BY run_time, patient_id ORDER BY admission_time DESC, event_id DESC
    ) = 1
),
facts AS (
    SELECT * REPLACE (if(tracked = lag(tracked) OVER runs, lag(gender) OVER runs, gender) AS gender)
    FROM latest
    WINDOW runs AS (PARTITION BY patient_id ORDER BY run_time)
),
figures AS (
    SELECT run_time, NULL::VARCHAR AS department, NULL::DATE AS admission_date, gender, MAP {
        'bed_occupancy': 100 * count(bed_id) FILTER (admitted) / nullif(count(bed_id), 0),
        'bed_turnover_rate': count(*) / nullif(count(DISTINCT bed_id), 0),
        'patient_demographics': count(*) FILTER (admitted)
    } AS by_view
    FROM facts GROUP BY run_time, gender
    UNION ALL
    SELECT run_time, NULL, admission_time::DATE, gender, MAP {'patient_volume_trend': count(*)}
    FROM facts GROUP BY 1, 3, 4
    UNION ALL
    SELECT run_time, department, NULL, gender, MAP {
        'department_inflow': count(*) FILTER (admitted),
        'overstay_patients': count(*) FILTER (hours > 50),
        'avg_treatment_duration': avg(hours),
        'treatment_duration_summary': avg(hours)
    }
    FROM facts WHERE department IS NOT NULL AND hospital_id IS NOT NULL GROUP BY 1, 2, 4
)
SELECT run_time, figure.key AS view_name, department, admission_date, gender,
    figure.value AS kpi_value
FROM (SELECT *, unnest(map_entries(by_view)) AS figure FROM figures)
WHERE view_name <> 'overstay_patients' OR kpi_value > 0
