WITH monthly AS {{monthly_counts}},
calendar AS (
    SELECT
        hospital_id, department,
        CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM monthly
    GROUP BY hospital_id, department
),
filled AS (
    SELECT hospital_id, department, month_start, coalesce(max(stays), 0) AS total_admissions
    FROM (FROM calendar UNION ALL BY NAME FROM monthly)
    GROUP BY ALL
)
SELECT
    *,
    lag(total_admissions, 1) OVER series AS prev_month_admissions,
    lag(total_admissions, 12) OVER series AS prev_year_admissions,
    round(10000 * (total_admissions - prev_month_admissions) / nullif(prev_month_admissions, 0)) / 100
        AS mom_growth_pct,
    round(10000 * (total_admissions - prev_year_admissions) / nullif(prev_year_admissions, 0)) / 100
        AS yoy_growth_pct
FROM filled
WINDOW series AS (PARTITION BY hospital_id, department ORDER BY month_start)
