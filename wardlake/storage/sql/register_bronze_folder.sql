SELECT
    hospital_id, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
    min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM patient_raw
GROUP BY ALL
