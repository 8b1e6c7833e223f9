WITH doctors AS (
    SELECT hospital_id, department, attending_doctor, count(*) AS stays, count(*) FILTER (flagged) AS readmitted
    FROM {{stays}}
    WHERE attending_doctor IS NOT NULL
    GROUP BY ALL
)
SELECT
    hospital_id, department, attending_doctor, stays, 100 * readmitted / stays AS readmission_rate_pct,
    100 * (sum(readmitted) OVER staff - readmitted) / nullif(sum(stays) OVER staff - stays, 0) AS peer_rate_pct,
    CAST(rank() OVER (staff ORDER BY readmitted / stays DESC) AS INTEGER) AS rate_rank
FROM doctors
WINDOW staff AS (PARTITION BY hospital_id, department)
