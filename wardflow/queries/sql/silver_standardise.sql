WITH spellings AS $label_spellings
SELECT e.* REPLACE (
    nullif(lower(trim(patient_id, ' ')), '') AS patient_id,
    g.standard AS gender,
    d.standard AS department
)
FROM patient_events e
LEFT JOIN spellings g ON g.column_name = 'gender' AND g.spelling = e.gender
LEFT JOIN spellings d ON d.column_name = 'department' AND d.spelling = e.department
