SELECT * REPLACE (
    [$iso_time FOR sent IN [admission_time]][1] AS admission_time,
    [$iso_time FOR sent IN [discharge_time]][1] AS discharge_time
)
FROM partner_events
