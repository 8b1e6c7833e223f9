WITH stored AS (SELECT patient_id, admission_date, true AS was_stored FROM {{stays}})
SELECT
    patient_id, admission_date, discharge_date, hospital_id, department, diagnosis_code,
    readmission_flag, length_of_stay_days, ingestion_timestamp,
    CASE WHEN NOT is_incoming THEN 'unchanged' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
FROM {{stays_with_increment}}
LEFT JOIN stored USING (patient_id, admission_date)
