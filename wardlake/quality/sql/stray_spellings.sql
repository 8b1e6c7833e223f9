WITH counts AS (
    SELECT *, upper(regexp_replace(spelling, '[^\p{L}\p{N}]', '', 'g')) AS bare, count(*) AS stays
    FROM (
        SELECT
            unnest(['hospital_id', 'department', 'diagnosis_code']) AS column_name,
            unnest([hospital_id, department, diagnosis_code]) AS spelling
        FROM {{stays}}
    )
    GROUP BY ALL
)
SELECT
    column_name, spelling, stays,
    first(spelling) OVER commonest_first AS usual_spelling, first(stays) OVER commonest_first AS usual_stays
FROM counts
WHERE bare <> ''
WINDOW commonest_first AS (PARTITION BY column_name, bare ORDER BY stays DESC, spelling)
QUALIFY spelling <> usual_spelling
