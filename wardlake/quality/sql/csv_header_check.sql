WITH per_file AS (
    SELECT file_id, names, count(*) FILTER (line_no > 1 AND trim(raw_line, ' ') <> '') AS lines
    FROM {{csv_lines}}
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        coalesce(lines, 0) AS data_lines,
        coalesce(array_to_string([
            name FOR name IN ['patient_id', 'admission_date', 'department', 'hospital_id']
            IF list_position(names, name) IS NULL
        ], ','), '') AS missing_required
    FROM csv_files
    LEFT JOIN per_file USING (file_id)
)
SELECT
    file_id, file_name,
    CASE
        WHEN coalesce(content, '') = '' THEN 'empty'
        WHEN missing_required <> '' THEN 'missing_required'
        WHEN names IS DISTINCT FROM {{standard_header}} THEN 'drifted'
        WHEN data_lines = 0 THEN 'no_rows'
        ELSE 'ok'
    END AS status,
    missing_required, data_lines, data_lines - declared_rows AS row_difference
FROM judged
