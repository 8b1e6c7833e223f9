SELECT
    column_name, count(record_id) AS row_count, count(record_id) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    min(value) FILTER (NOT is_personal) AS min_value, max(value) FILTER (NOT is_personal) AS max_value
FROM (
    SELECT
        *,
        column_name IN (
            'patient_id', 'first_name', 'last_name', 'date_of_birth', 'contact_number', 'email', 'diagnosis_desc'
        ) AS is_personal
    FROM (SELECT unnest({{standard_header}}) AS column_name)
    LEFT JOIN {{source_cells}} USING (column_name)
)
GROUP BY ALL
