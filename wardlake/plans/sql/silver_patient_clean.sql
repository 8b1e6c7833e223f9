SELECT
    '***MASKED***' AS first_name, '***MASKED***' AS last_name, CAST(NULL AS DATE) AS date_of_birth, gender,
    regexp_replace(contact_number, '[0-9]', '*', 'g') AS contact_number, '***MASKED***' AS email,
    admission_date, discharge_date, department, diagnosis_code, diagnosis_desc, attending_doctor,
    hospital_id, readmission_flag, ingestion_timestamp, 'silver' AS layer, data_source,
    length_of_stay_days, patient_id, true AS pii_masked
FROM {{stays}}
