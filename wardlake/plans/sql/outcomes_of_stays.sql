SELECT
    *,
    round(10000 * (total_cases - readmissions) / total_cases) / 100 AS outcome_score,
    {{outcome_tier}} AS outcome_category
FROM (
    SELECT
        diagnosis_code, diagnosis_desc, department,
        count(*) AS total_cases,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_los_days,
        count(*) FILTER (flagged) AS readmissions
    FROM stays
    GROUP BY ALL
)
