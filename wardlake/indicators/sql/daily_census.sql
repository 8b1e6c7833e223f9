WITH periods AS (
    SELECT hospital_id, admission_date, discharge_date
    FROM {{stays}}
    WHERE discharge_date IS NULL OR discharge_date >= admission_date
)
SELECT
    hospital_id, census_date,
    count(*) FILTER (admission_date = census_date) AS admissions,
    count(*) FILTER (discharge_date = census_date) AS discharges,
    count(*) FILTER (admission_date <= census_date AND census_date < discharge_date) AS occupied,
    count(*) FILTER (admission_date <= census_date AND discharge_date IS NULL) AS open_stays
FROM (
    SELECT *, CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS census_date
    FROM periods
)
GROUP BY ALL
