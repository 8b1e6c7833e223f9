WITH rated AS (
    SELECT
        hospital_id, department, month_start,
        CAST(sum(stays) OVER past_year AS BIGINT) AS stays_12m,
        CAST(sum(flagged_stays) OVER past_year AS BIGINT) AS readmitted_12m,
        round(10000 * readmitted_12m / stays_12m) / 100 AS readmission_rate_pct,
        {{risk_tier}} AS risk_category
    FROM {{monthly_counts}}
    WINDOW past_year AS (PARTITION BY hospital_id, department ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
)
SELECT *, lag(risk_category) OVER (PARTITION BY hospital_id, department ORDER BY month_start) AS previous_category
FROM rated
