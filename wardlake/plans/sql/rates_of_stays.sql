SELECT
    *,
    round(10000 * readmitted_patients / total_patients) / 100 AS readmission_rate_pct,
    {{risk_tier}} AS risk_category
FROM (
    SELECT hospital_id, department, count(*) AS total_patients, count(*) FILTER (flagged) AS readmitted_patients
    FROM stays
    GROUP BY ALL
)
