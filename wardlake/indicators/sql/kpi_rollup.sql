SELECT
    CASE grouping(region, hospital_id, department)
        WHEN 7 THEN 'all' WHEN 6 THEN 'department' WHEN 3 THEN 'region' WHEN 1 THEN 'hospital'
        ELSE 'hospital_department'
    END AS rollup_level,
    region, hospital_id, department, count(*) AS stays, count(DISTINCT patient_id) AS patients,
    round(10000 * count(*) FILTER (flagged) / count(*)) / 100 AS readmission_rate_pct,
    round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100 AS avg_length_of_stay
FROM {{stays}}
LEFT JOIN hospitals USING (hospital_id)
GROUP BY GROUPING SETS ((), (department), (region), (region, hospital_id), (region, hospital_id, department))
HAVING count(*) > 0
