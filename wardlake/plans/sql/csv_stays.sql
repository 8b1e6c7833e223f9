WITH records AS (
    SELECT *, [origin.file_id, origin.line_no] AS record_id FROM {{csv_records}} WHERE origin.is_standard
)
FROM {{stays_of_records}}
