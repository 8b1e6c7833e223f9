WITH remaining AS (
    WITH records AS (FROM patient_raw WHERE date_trunc('month', ingestion_timestamp) <> DATE '2024-03-01')
    FROM {{stays_of_records}}
)
SELECT
    patient_id, admission_date, if(remaining.record_id IS NULL, 'deleted', 'reverted') AS action,
    remaining.hospital_id, remaining.department, remaining.discharge_date, remaining.ingestion_timestamp
FROM {{stays}} AS stored
LEFT JOIN remaining USING (patient_id, admission_date)
WHERE date_trunc('month', stored.ingestion_timestamp) = DATE '2024-03-01'
