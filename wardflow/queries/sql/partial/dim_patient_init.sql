SELECT patient_id, gender, age, $now AS effective_from, NULL::TIMESTAMP AS effective_to,
    true AS is_current
FROM $latest
