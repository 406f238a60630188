(age IS NULL AND (document ->> 'age') IS NOT NULL)
OR (bed_id IS NULL AND (document ->> 'bed_id') IS NOT NULL)
OR (hospital_id IS NULL AND (document ->> 'hospital_id') IS NOT NULL)
