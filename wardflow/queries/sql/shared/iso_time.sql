-- The UTC time that the ISO-8601 value `sent` stands for, or null.
CASE WHEN regexp_full_match(
    sent, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?'
) THEN timezone('UTC', try_cast(
    CASE
        WHEN length(sent) = 10 THEN sent || ' 00:00:00Z'
        WHEN regexp_matches(sent[11:], '[Z+-]') THEN sent
        ELSE sent || 'Z'
    END AS TIMESTAMPTZ
)) END
