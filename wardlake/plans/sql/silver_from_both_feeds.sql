WITH records AS (
    SELECT * EXCLUDE (origin), 'csv' AS feed, [1, origin.file_id, origin.line_no] AS record_id
    FROM {{csv_records}}
    WHERE origin.is_standard
    UNION ALL BY NAME
    SELECT *, 'hl7' AS feed, [0, file_id, message_no] AS record_id
    FROM {{hl7_messages}}
)
SELECT
    patient_id, admission_date, discharge_date, hospital_id, department, diagnosis_code,
    readmission_flag, length_of_stay_days, ingestion_timestamp, feed
FROM {{stays_of_records}}
