WITH moves AS (
    SELECT hospital_id, bed_id,
        unnest([admission_time, discharge_time]) AS moment, unnest([1, -1]) AS change
    FROM $bed_stays
),
occupied AS (
    SELECT hospital_id, bed_id, moment AS taken, lead(moment) OVER bed AS changed
    FROM moves
    WINDOW bed AS (PARTITION BY hospital_id, bed_id ORDER BY moment)
    QUALIFY sum(change) OVER bed > 0 AND changed > taken
),
weeks AS (
    SELECT *, count(DISTINCT bed_id) OVER (PARTITION BY hospital_id) AS bed_count,
        unnest(range(date_trunc('week', taken), changed, INTERVAL 7 DAY)) AS monday
    FROM occupied
)
SELECT hospital_id, monday::DATE AS week_start, bed_count,
    sum(epoch_us(least(changed, monday + INTERVAL 7 DAY)) - epoch_us(greatest(taken, monday)))
        / 3.6e9 AS occupied_hours,
    100 * occupied_hours / (168 * bed_count) AS utilisation_percent
FROM weeks
GROUP BY hospital_id, monday, bed_count
