WITH records AS (FROM patient_raw WHERE ingestion_timestamp <= TIMESTAMP '2024-01-01')
SELECT
    patient_id, admission_date, discharge_date, hospital_id, department, diagnosis_code,
    readmission_flag, length_of_stay_days, ingestion_timestamp
FROM {{stays_of_records}}
