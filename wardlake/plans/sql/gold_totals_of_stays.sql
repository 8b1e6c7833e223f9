SELECT
    'admission_trends' AS table_name, count(*) AS row_count,
    CAST(coalesce(sum(total_admissions), 0) AS BIGINT) AS stays, CAST(NULL AS BIGINT) AS readmissions
FROM {{trends_of_stays}}
UNION ALL
SELECT
    'readmission_rates', count(*),
    CAST(coalesce(sum(total_patients), 0) AS BIGINT), CAST(coalesce(sum(readmitted_patients), 0) AS BIGINT)
FROM {{rates_of_stays}}
UNION ALL
SELECT
    'treatment_outcomes', count(*),
    CAST(coalesce(sum(total_cases), 0) AS BIGINT), CAST(coalesce(sum(readmissions), 0) AS BIGINT)
FROM {{outcomes_of_stays}}
