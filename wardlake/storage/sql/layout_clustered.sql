SELECT
    patient_id, admission_date, discharge_date, hospital_id, department, diagnosis_code,
    readmission_flag, length_of_stay_days, ingestion_timestamp
FROM {{stays}}
