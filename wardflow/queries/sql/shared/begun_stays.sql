-- The stays begun by now, with the whole hours that each has lasted so far.
SELECT *, discharge_time IS NULL OR $admitted AS is_present,
    (epoch_us(least(discharge_time, $now)) - epoch_us(admission_time)) // 3600000000 AS stay_hour
FROM $stays
WHERE admission_time <= $now AND (discharge_time IS NULL OR discharge_time > admission_time)
