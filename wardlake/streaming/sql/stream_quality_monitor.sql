SELECT
    hospital_id, window_start, count(*) AS records,
    count(*) FILTER (patient_id IS NULL OR admission_date IS NULL OR department IS NULL) AS incomplete,
    20 * incomplete > records AS alert
FROM (SELECT *, CAST(ingestion_timestamp AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM patient_raw)
GROUP BY hospital_id, window_start
