WITH records AS (FROM patient_raw)
FROM {{stays_of_records}}
