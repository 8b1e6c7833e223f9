WITH stays AS {{stays}}
SELECT *, 100 * readmissions / sum(readmissions) OVER (PARTITION BY from_hospital_id) AS share_pct
FROM (
    SELECT
        previous_hospital_id AS from_hospital_id, hospital_id AS to_hospital_id, count(*) AS readmissions,
        count(*) FILTER (gap_days = 0) AS same_day,
        count(*) FILTER (nullif(diagnosis_code, '') = previous_code) AS same_diagnosis,
        avg(gap_days) AS avg_gap_days
    FROM {{returns_of_stays}}
    WHERE is_return
    GROUP BY ALL
)
