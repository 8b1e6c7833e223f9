SELECT
    patient_id, count(*) AS stays, count(*) FILTER (flagged) AS flagged_stays,
    count(DISTINCT hospital_id) AS hospitals, min(admission_date) AS first_admission,
    max(admission_date) AS last_admission, arg_max(department, admission_date) AS last_department,
    CAST(sum(greatest(coalesce(length_of_stay_days, 0), 0)) AS BIGINT) AS bed_days,
    max(stays_in_year) AS peak_stays_365d
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY patient_id ORDER BY admission_date RANGE BETWEEN CURRENT ROW AND INTERVAL 364 DAYS FOLLOWING
        ) AS stays_in_year
    FROM {{stays}}
)
GROUP BY ALL
