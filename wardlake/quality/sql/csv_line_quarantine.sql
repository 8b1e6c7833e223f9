SELECT
    source_file, origin.line_no,
    CASE
        WHEN origin.width < 15 THEN 'too_few_fields'
        WHEN origin.width > 15 THEN 'too_many_fields'
        ELSE 'bad_date'
    END AS reason,
    origin.raw_line
FROM {{csv_records}}
WHERE origin.is_standard AND (origin.width <> 15 OR origin.has_bad_date)
