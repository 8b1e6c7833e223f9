WITH ended AS (SELECT *, if(length_of_stay_days > 0, discharge_date, admission_date) AS stay_end FROM {{stays}}),
marked AS (
    SELECT
        *,
        NOT EXISTS (
            FROM ended AS earlier
            WHERE earlier.patient_id = stay.patient_id AND earlier.admission_date < stay.admission_date
                AND stay.admission_date <= earlier.stay_end + 1
        ) AS opens
    FROM ended AS stay
)
SELECT
    patient_id, min(admission_date) AS episode_start, max(stay_end) AS episode_end, count(*) AS stays,
    count(DISTINCT hospital_id) AS hospitals, last(hospital_id ORDER BY admission_date) AS last_hospital_id
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY admission_date) AS episode_no FROM marked
)
GROUP BY patient_id, episode_no
