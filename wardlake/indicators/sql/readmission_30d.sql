WITH stays AS {{stays}}
SELECT *, round(10000 * readmissions / total_stays) / 100 AS readmission_rate_pct, {{risk_tier}} AS risk_category
FROM (
    SELECT hospital_id, department, count(*) AS total_stays, count(*) FILTER (is_return) AS readmissions
    FROM {{returns_of_stays}}
    GROUP BY ALL
)
