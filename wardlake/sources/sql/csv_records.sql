-- Every data line of every file, read by header name.
WITH picked AS (
    SELECT
        *,
        [fields[list_position(names, name)] FOR name IN standard || ['admission_type', 'payer']] AS texts,
        [if(text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(text AS DATE), NULL) FOR text IN texts] AS dates
    FROM (SELECT *, {{standard_header}} AS standard FROM {{csv_lines}})
    WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
)
SELECT
    texts[1] AS patient_id, texts[2] AS first_name, texts[3] AS last_name, dates[4] AS date_of_birth,
    texts[5] AS gender, texts[6] AS contact_number, texts[7] AS email, dates[8] AS admission_date,
    dates[9] AS discharge_date, texts[10] AS department, texts[11] AS diagnosis_code,
    texts[12] AS diagnosis_desc, texts[13] AS attending_doctor, texts[14] AS hospital_id,
    texts[15] AS readmission_flag, texts[16] AS admission_type, texts[17] AS payer,
    landed_at AS ingestion_timestamp, file_name AS source_file,
    'bronze' AS layer, 'EHR_SYSTEM' AS data_source,
    struct_pack(
        file_id, line_no, raw_line, names,
        is_standard := names = standard,
        width := len(fields),
        has_bad_date := list_bool_or([texts[i] IS NOT NULL AND dates[i] IS NULL FOR i IN [4, 8, 9]])
    ) AS origin
FROM picked
