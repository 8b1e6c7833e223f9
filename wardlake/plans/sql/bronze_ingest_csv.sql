SELECT * EXCLUDE (admission_type, payer, origin)
FROM {{csv_records}}
WHERE origin.is_standard
