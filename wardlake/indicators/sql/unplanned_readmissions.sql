WITH stays AS (SELECT *, nullif(lower(trim(admission_type, ' ')), '') AS kind FROM {{stays_with_increment}})
SELECT
    hospital_id, payer, count(kind) AS stays, count(*) - count(kind) AS untyped_stays,
    count(*) FILTER (is_return AND kind IN ('elective', 'transfer')) AS planned_returns,
    count(kind) FILTER (is_return) - planned_returns AS unplanned_returns,
    round(10000 * unplanned_returns / nullif(count(kind), 0)) / 100 AS unplanned_rate_pct
FROM {{returns_of_stays}}
GROUP BY hospital_id, payer
