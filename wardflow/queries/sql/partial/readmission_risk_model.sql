SELECT event_id, returned AS is_readmitted
FROM $discharges
WHERE discharge_time BETWEEN '2023-12-01' AND '2023-12-30'
