-- Every line of every file, with its fields and the names in its file's header.
WITH lines AS (
    SELECT
        file_id, file_name, landed_at,
        unnest(parts) AS raw_line,
        CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM csv_files
    )
),
split AS (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM lines
)
SELECT line.*, [lower(trim(name, ' ')) FOR name IN header.fields] AS names
FROM split AS line
JOIN split AS header ON header.file_id = line.file_id AND header.line_no = 1
