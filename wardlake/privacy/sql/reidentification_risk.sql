WITH classes AS (
    SELECT hospital_id, count(*) AS members, count(DISTINCT patient_id) AS size
    FROM {{stays}}
    GROUP BY hospital_id, department, gender, year(admission_date), month(admission_date)
)
SELECT
    hospital_id, CAST(sum(members) AS BIGINT) AS stays, count(*) AS classes, min(size) AS smallest_class,
    CAST(sum(if(size = 1, members, 0)) AS BIGINT) AS unique_stays,
    CAST(sum(if(size < 5, members, 0)) AS BIGINT) AS stays_below_k
FROM classes
GROUP BY ALL
