SELECT
    hospital_id, CAST(date_trunc('month', ingestion_timestamp) AS DATE) AS month_start, count(*) AS records,
    count(*) FILTER (delay < 0) AS future_dated, count(*) FILTER (delay IN (0, 1)) AS on_time,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS late, count(*) FILTER (delay > 7) AS very_late,
    CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (
    SELECT DISTINCT *, CAST(ingestion_timestamp AS DATE) - coalesce(discharge_date, admission_date) AS delay
    FROM patient_raw
)
WHERE delay IS NOT NULL
GROUP BY ALL
