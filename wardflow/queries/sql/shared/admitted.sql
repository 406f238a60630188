coalesce(discharge_time > $now, false)
