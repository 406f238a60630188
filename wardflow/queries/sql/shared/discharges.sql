-- The timed stays, and whether the patient came back after more than 6 and at most 720 hours.
SELECT *, coalesce(
    epoch_us(lead(admission_time) OVER (PARTITION BY patient_id ORDER BY admission_time))
        - epoch_us(discharge_time) BETWEEN 6 * 3600000000 + 1 AND 720 * 3600000000,
    false
) AS returned
FROM $stays
QUALIFY discharge_time > admission_time
