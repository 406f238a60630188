WITH traits AS (
    SELECT hospital_id, ingested_at >= $now - INTERVAL 7 DAY AS is_recent,
        unnest(['department', 'gender', 'age_band', 'has_discharge', 'has_bed']) AS trait,
        unnest([
            department, gender, if(age BETWEEN 1 AND 100, age // 10, NULL)::TEXT,
            (discharge_time IS NULL)::TEXT, (bed_id IS NULL)::TEXT
        ]) AS sent
    FROM patient_events
),
counted AS (
    SELECT hospital_id, trait,
        count(*) FILTER (is_recent) AS recent, count(*) FILTER (NOT is_recent) AS earlier,
        sum(count(*) FILTER (is_recent)) OVER one_trait::BIGINT AS recent_events,
        sum(count(*) FILTER (NOT is_recent)) OVER one_trait::BIGINT AS earlier_events,
        count(*) / sum(count(*)) OVER one_trait AS share
    FROM traits
    GROUP BY hospital_id, trait, sent
    WINDOW one_trait AS (PARTITION BY hospital_id, trait)
)
SELECT hospital_id, trait, recent_events, earlier_events,
    sum(abs(recent / recent_events - earlier / earlier_events)) / 2 AS shifted_share,
    sum(sqrt(2 / pi() * share * (1 - share) * (1 / recent_events + 1 / earlier_events))) / 2
        AS chance_share,
    shifted_share > 4 * chance_share AND shifted_share > 0.05 AS is_drifting
FROM counted
WHERE recent_events > 0 AND earlier_events > 0
GROUP BY hospital_id, trait, recent_events, earlier_events
