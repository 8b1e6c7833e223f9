WITH stays AS (SELECT *, CAST(date_trunc('week', admission_date) AS DATE) AS period FROM {{stays}})
SELECT * RENAME (period AS week_start)
FROM {{trends_of_periods}}
