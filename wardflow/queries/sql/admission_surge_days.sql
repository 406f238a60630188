WITH counted AS (
    SELECT hospital_id, admission_time::DATE AS admission_date, count(*) AS n
    FROM $stays
    GROUP BY ALL
),
calendar AS (
    SELECT hospital_id,
        unnest(generate_series(min(admission_date), max(admission_date), INTERVAL 1 DAY))::DATE, 0
    FROM counted
    GROUP BY hospital_id
),
daily AS (
    SELECT hospital_id, admission_date, sum(n)::BIGINT AS admissions
    FROM (FROM counted UNION ALL FROM calendar)
    GROUP BY ALL
)
SELECT *, avg(admissions) OVER one_week AS mean_7d,
    CASE WHEN count(*) OVER four_weeks = 28 THEN avg(admissions) OVER four_weeks END AS baseline,
    count(*) OVER four_weeks = 28
        AND 2 * 28 * admissions > 3 * sum(admissions) OVER four_weeks AS is_surge
FROM daily
WINDOW
    one_week AS (PARTITION BY hospital_id ORDER BY admission_date ROWS 6 PRECEDING),
    four_weeks AS (
        PARTITION BY hospital_id ORDER BY admission_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
