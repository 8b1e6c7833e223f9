WITH aged AS (
    SELECT
        *,
        (CAST(strftime(admission_date, '%Y%m%d') AS INTEGER) - CAST(strftime(date_of_birth, '%Y%m%d') AS INTEGER))
            // 10000 AS age,
        CASE
            WHEN age IS NULL OR date_of_birth = DATE '1900-01-01' OR date_of_birth > admission_date THEN 'unknown'
            WHEN age < 18 THEN '0-17'
            WHEN age < 45 THEN '18-44'
            WHEN age < 65 THEN '45-64'
            WHEN age < 90 THEN '65-89'
            ELSE '90+'
        END AS age_band
    FROM {{stays}}
)
SELECT
    department, age_band, gender, if(count(*) < 11, NULL, count(*)) AS stays,
    100 * count(*) FILTER (flagged) / stays AS readmission_rate_pct, stays IS NULL AS suppressed
FROM aged
GROUP BY department, age_band, gender
