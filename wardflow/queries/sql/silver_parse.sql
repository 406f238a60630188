SELECT * EXCLUDE (healthcare_event_payload, document),
    document IS NOT NULL AS is_object, $wrong_type AS has_wrong_type
FROM $payloads
