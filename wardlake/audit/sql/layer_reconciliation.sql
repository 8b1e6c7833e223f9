WITH fates AS (
    SELECT
        *,
        CASE
            WHEN patient_id IS NULL OR admission_date IS NULL OR department IS NULL THEN 'incomplete'
            WHEN record_id IN (SELECT record_id FROM {{stays}}) THEN 'kept'
            ELSE 'superseded'
        END AS fate
    FROM patient_raw
)
SELECT
    source_file, count(*) AS bronze_rows, count(DISTINCT ingestion_timestamp) AS loads,
    count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(DISTINCT record_id) FILTER (fate = 'incomplete') AS incomplete,
    count(DISTINCT record_id) FILTER (fate = 'kept') AS kept,
    count(DISTINCT record_id) FILTER (fate = 'superseded') AS superseded
FROM fates
GROUP BY ALL
