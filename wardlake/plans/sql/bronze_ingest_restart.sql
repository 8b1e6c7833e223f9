SELECT source_file, hospital_id, count(*) AS row_count, ingestion_timestamp
FROM {{bronze_ingest_csv}}
GROUP BY ALL
