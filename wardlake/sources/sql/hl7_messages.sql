WITH decoded AS (
    SELECT
        *,
        [
            [
                nullif(array_to_string([
                    coalesce(MAP {'\F\': '|', '\S\': '^', '\T\': '&', '\R\': '~', '\E\': '\'}[token], token)
                    FOR token IN regexp_extract_all(component, '\\[FSTRE]\\|[^\\]+|\\')
                ], ''), '')
                FOR component IN string_split(split_part(field, '~', 1), '^')
            ]
            FOR field IN string_split(segment, '|')
        ] AS fields
    FROM {{hl7_segments}}
    WHERE message_no > 0
),
messages AS (
    SELECT
        file_id, file_name, landed_at, message_no,
        arg_min(fields, segment_no) AS msh,
        arg_min(fields[2:], segment_no) FILTER (segment LIKE 'PID|%') AS pid,
        arg_min(fields[2:], segment_no) FILTER (segment LIKE 'PV1|%') AS pv1,
        arg_min(fields[2:], segment_no) FILTER (segment LIKE 'DG1|%') AS dg1
    FROM decoded
    GROUP BY ALL
)
SELECT
    file_id, file_name AS source_file, message_no, msh[10][1] AS control_id, msh[9][2] AS event_type,
    if(msh[7][1] SIMILAR TO '\d{14}', try_strptime(msh[7][1], '%Y%m%d%H%M%S'), NULL) AS sent_at,
    pv1[19][1] AS visit_number, pid[3][1] AS patient_id, pid[5][2] AS first_name, pid[5][1] AS last_name,
    CAST(try_strptime(regexp_extract(pid[7][1], '^\d{8}'), '%Y%m%d') AS DATE) AS date_of_birth,
    pid[8][1] AS gender, pid[13][1] AS contact_number, pid[13][4] AS email,
    CAST(try_strptime(regexp_extract(pv1[44][1], '^\d{8}'), '%Y%m%d') AS DATE) AS admission_date,
    CAST(try_strptime(regexp_extract(pv1[45][1], '^\d{8}'), '%Y%m%d') AS DATE) AS discharge_date,
    pv1[3][1] AS department, dg1[3][1] AS diagnosis_code, dg1[3][2] AS diagnosis_desc,
    pv1[7][2] AS attending_doctor, msh[4][1] AS hospital_id,
    if(pv1[13][1] = 'R', 'Y', 'N') AS readmission_flag, landed_at AS ingestion_timestamp
FROM messages
