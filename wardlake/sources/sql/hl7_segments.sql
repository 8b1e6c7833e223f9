-- Every segment of every file, with the number of the message it belongs to; 0 before the first.
SELECT
    *,
    CAST(count(*) FILTER (segment LIKE 'MSH|%') OVER (PARTITION BY file_id ORDER BY segment_no) AS INTEGER)
        AS message_no
FROM (
    SELECT file_id, file_name, landed_at, unnest(parts) AS segment, generate_subscripts(parts, 1) AS segment_no
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM hl7_files)
)
