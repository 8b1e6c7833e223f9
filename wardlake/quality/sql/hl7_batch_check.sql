WITH segments AS {{hl7_segments}},
messages AS (
    SELECT
        file_id, landed_at, message_no,
        string_split(arg_min(segment, segment_no), '|') AS msh,
        bool_or(segment LIKE 'PID|%') AND bool_or(segment LIKE 'PV1|%') AS is_complete
    FROM segments
    WHERE message_no > 0
    GROUP BY ALL
),
counts AS (
    SELECT
        file_id, count(*) AS messages, count(*) FILTER (NOT is_complete) AS incomplete,
        count(*) FILTER (copy_no > 1 AND msh[4] <> '' AND msh[10] <> '') AS resent
    FROM (
        SELECT *, row_number() OVER (PARTITION BY msh[4], msh[10] ORDER BY landed_at, file_id, message_no) AS copy_no
        FROM messages
    )
    GROUP BY ALL
),
envelopes AS (
    SELECT
        file_id, bool_or(segment LIKE 'BHS|%') AS opens_batch,
        split_part(arg_max(segment, segment_no) FILTER (segment LIKE 'BTS|%'), '|', 2) AS trailer
    FROM segments
    GROUP BY ALL
)
SELECT
    file_id, file_name,
    coalesce(counts.messages, 0) AS messages, coalesce(incomplete, 0) AS incomplete, coalesce(resent, 0) AS resent,
    if(trailer SIMILAR TO '\d{1,9}', try_cast(trailer AS BIGINT), NULL) AS declared,
    CASE
        WHEN counts.messages IS NULL THEN 'empty'
        WHEN opens_batch AND declared IS NULL THEN 'truncated'
        WHEN declared <> counts.messages THEN 'count_mismatch'
        ELSE 'ok'
    END AS status
FROM hl7_files
LEFT JOIN counts USING (file_id)
LEFT JOIN envelopes USING (file_id)
