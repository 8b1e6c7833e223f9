SELECT
    hospital_id, verdict.name AS rule_name, count(*) AS rows_checked,
    count(*) FILTER (verdict.fails) AS rows_failed, 100 * rows_failed / rows_checked AS failed_pct
FROM (SELECT hospital_id, unnest(verdicts) AS verdict FROM {{rule_verdicts}})
GROUP BY hospital_id, rule_name
