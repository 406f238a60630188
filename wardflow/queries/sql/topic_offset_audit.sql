WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
        AS step
    FROM topic_messages
)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS message_count,
    count(*) FILTER (step = 0) AS redelivered_count,
    count(*) FILTER (step > 1) AS gap_count,
    last_offset - first_offset + 1 - message_count AS missing_count,
    greatest(max(step) - 1, 0) AS largest_gap
FROM steps
GROUP BY msg_partition
