WITH records AS (FROM patient_raw WHERE ingestion_timestamp <= '2024-01-01'),
reasoned AS (
    SELECT
        *,
        CASE
            WHEN ingestion_timestamp > '2024-01-01' THEN NULL
            WHEN patient_id IS NULL OR admission_date IS NULL OR department IS NULL THEN 'incomplete'
            WHEN record_id NOT IN (SELECT record_id FROM {{stays_of_records}}) THEN 'superseded'
        END AS reason
    FROM patient_raw
)
SELECT
    record_id, hospital_id, ingestion_timestamp, if(reason IS NULL, 'bronze', 'archive') AS stored_in, reason,
    count(*) AS copies
FROM reasoned
GROUP BY ALL
