SELECT * EXCLUDE (origin)
FROM {{csv_records}}
WHERE list_has_all(origin.names, ['patient_id', 'admission_date', 'department', 'hospital_id'])
