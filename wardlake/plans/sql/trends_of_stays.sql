-- Quotients are scaled to hundredths before dividing, which leaves exact halves exact.
SELECT
    *,
    lag(total_admissions) OVER (PARTITION BY hospital_id, department ORDER BY admission_year, admission_month)
        AS prev_month_admissions,
    round(10000 * (total_admissions - prev_month_admissions) / prev_month_admissions) / 100 AS mom_growth_pct
FROM (
    SELECT
        hospital_id, department,
        CAST(year(admission_date) AS INTEGER) AS admission_year,
        CAST(month(admission_date) AS INTEGER) AS admission_month,
        count(*) AS total_admissions,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_length_of_stay,
        count(DISTINCT diagnosis_code) AS unique_diagnoses
    FROM stays
    GROUP BY ALL
)
