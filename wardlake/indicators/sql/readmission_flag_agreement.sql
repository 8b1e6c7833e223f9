WITH stays AS {{stays}}
SELECT
    hospital_id,
    count(*) FILTER (flagged AND is_return) AS flag_and_return,
    count(*) FILTER (flagged AND NOT is_return) AS flag_only,
    count(*) FILTER (NOT flagged AND is_return) AS return_only,
    count(*) FILTER (NOT flagged AND NOT is_return) AS neither,
    100 * return_only / nullif(flag_and_return + return_only, 0) AS missed_pct
FROM {{returns_of_stays}}
GROUP BY hospital_id
