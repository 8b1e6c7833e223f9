WITH stays AS (SELECT *, admission_date AS period FROM {{stays}})
SELECT * RENAME (period AS admission_date)
FROM {{trends_of_periods}}
