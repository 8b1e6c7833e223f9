SELECT * RENAME (outcome_score AS recovery_rate_pct), {{outcome_tier}} AS outcome_category
FROM (
    SELECT
        left(diagnosis_code, 3) AS diagnosis_category, count(*) AS total_cases,
        count(*) FILTER (flagged) AS readmissions,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los_days,
        round(10000 * (total_cases - readmissions) / total_cases) / 100 AS outcome_score
    FROM {{stays}}
    GROUP BY diagnosis_category
)
