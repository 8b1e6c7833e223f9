WITH first_view AS (
    WITH records AS (
        FROM patient_raw
        WHERE ingestion_timestamp < date_trunc('month', admission_date) + INTERVAL 1 MONTH + INTERVAL 5 DAYS
    )
    FROM {{stays_of_records}}
)
SELECT
    hospital_id, CAST(date_trunc('month', admission_date) AS DATE) AS month_start,
    count(*) FILTER (is_first) AS first_admissions, count(*) FILTER (NOT is_first) AS final_admissions,
    count(*) FILTER (is_first AND flagged) AS first_readmitted,
    count(*) FILTER (NOT is_first AND flagged) AS final_readmitted
FROM (SELECT *, true AS is_first FROM first_view UNION ALL SELECT *, false FROM {{stays}})
GROUP BY ALL
