WITH later AS (
    WITH records AS (FROM patient_raw WHERE ingestion_timestamp <= TIMESTAMP '2024-07-01')
    FROM {{stays_of_records}}
)
SELECT
    patient_id, admission_date,
    if(earlier.ingestion_timestamp IS NULL, 'insert', 'update') AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(
        ',',
        if(earlier.department IS DISTINCT FROM later.department, 'department', NULL),
        if(earlier.diagnosis_code IS DISTINCT FROM later.diagnosis_code, 'diagnosis_code', NULL),
        if(earlier.discharge_date IS DISTINCT FROM later.discharge_date, 'discharge_date', NULL),
        if(earlier.hospital_id IS DISTINCT FROM later.hospital_id, 'hospital_id', NULL),
        if(earlier.readmission_flag IS DISTINCT FROM later.readmission_flag, 'readmission_flag', NULL)
    ) END AS changed_columns,
    earlier.ingestion_timestamp AS old_ingestion, later.ingestion_timestamp AS new_ingestion
FROM later
LEFT JOIN {{silver_as_of}} AS earlier USING (patient_id, admission_date)
WHERE changed_columns IS DISTINCT FROM ''
