WITH per_stay AS (
    SELECT
        column_name, stay,
        stay IS NOT NULL AND count(DISTINCT record_id) > 1 AS is_duplicate,
        count(DISTINCT value) AS spellings,
        first(value ORDER BY ingestion_timestamp DESC, record_id DESC) AS winning_value
    FROM {{source_cells}}
    GROUP BY column_name, stay
)
SELECT
    column_name,
    count(*) FILTER (is_duplicate) AS duplicate_stays,
    count(*) FILTER (is_duplicate AND spellings > 1) AS conflicting_stays,
    count(*) FILTER (is_duplicate AND spellings > 0 AND winning_value IS NULL) AS lost_values
FROM (SELECT unnest({{standard_header}}) AS column_name)
LEFT JOIN per_stay USING (column_name)
WHERE column_name NOT IN ('patient_id', 'admission_date')
GROUP BY ALL
