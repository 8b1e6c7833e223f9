SELECT admission_date, count(*) AS admissions
FROM {{stays}}
GROUP BY ALL
