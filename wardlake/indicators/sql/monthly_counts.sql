SELECT
    hospital_id, department, CAST(date_trunc('month', admission_date) AS DATE) AS month_start,
    count(*) AS stays, count(*) FILTER (flagged) AS flagged_stays
FROM {{stays}}
GROUP BY ALL
