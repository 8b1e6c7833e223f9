SELECT
    hospital_id, count(*) AS stays, count(*) FILTER (flagged) AS observed, fsum(stratum_rate) AS expected,
    observed / nullif(expected, 0) AS observed_to_expected
FROM (
    SELECT *, avg(CAST(flagged AS INTEGER)) OVER (PARTITION BY left(diagnosis_code, 3), department) AS stratum_rate
    FROM {{stays}}
)
GROUP BY hospital_id
