-- Admission trends of "stays", by its column "period".
SELECT
    *,
    lag(total_admissions) OVER (PARTITION BY hospital_id, department ORDER BY period) AS prev_admissions,
    round(10000 * (total_admissions - prev_admissions) / prev_admissions) / 100 AS growth_pct
FROM (
    SELECT
        hospital_id, department, period, count(*) AS total_admissions,
        round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_length_of_stay,
        count(DISTINCT diagnosis_code) AS unique_diagnoses
    FROM stays
    GROUP BY ALL
)
