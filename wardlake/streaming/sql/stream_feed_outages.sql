SELECT
    hospital_id,
    lag(ingestion_timestamp) OVER (PARTITION BY hospital_id ORDER BY ingestion_timestamp) AS last_seen,
    ingestion_timestamp AS resumed_at,
    count(*) AS backlog_rows
FROM patient_raw
WHERE hospital_id IS NOT NULL
GROUP BY hospital_id, ingestion_timestamp
QUALIFY resumed_at > last_seen + INTERVAL 84 HOURS
