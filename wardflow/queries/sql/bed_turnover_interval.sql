WITH gaps AS (
    SELECT *, (epoch_us(admission_time) - epoch_us(max(discharge_time) OVER earlier)) / 3600000000
        AS idle_hours
    FROM $bed_stays
    WINDOW earlier AS (
        PARTITION BY hospital_id, bed_id ORDER BY admission_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT hospital_id, department, count(*) AS turnovers,
    count(*) FILTER (idle_hours <= 2) AS quick_turnovers,
    avg(idle_hours) AS mean_idle_hours, max(idle_hours) AS max_idle_hours
FROM gaps
WHERE idle_hours >= 0
GROUP BY ALL
