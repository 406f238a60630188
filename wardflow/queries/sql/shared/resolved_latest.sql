-- The latest admissions as the star shows them: a ward that is only partly named resolves to none.
SELECT * REPLACE (
        if(hospital_id IS NULL, NULL, department) AS department,
        if(department IS NULL, NULL, hospital_id) AS hospital_id
    ),
    $hours AS length_of_stay_hours, $admitted AS is_currently_admitted
FROM $latest
