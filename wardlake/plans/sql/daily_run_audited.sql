-- One run over all files. The rules are stated over "patient_raw", which here is both feeds.
WITH patient_raw AS MATERIALIZED (
    SELECT * EXCLUDE (origin), [1, origin.file_id, origin.line_no] AS record_id
    FROM {{csv_records}}
    WHERE list_has_all(origin.names, ['patient_id', 'admission_date', 'department', 'hospital_id'])
    UNION ALL BY NAME
    SELECT *, [0, file_id, message_no] AS record_id
    FROM {{hl7_messages}}
),
judged AS (SELECT *, len([verdict FOR verdict IN verdicts IF verdict.fails]) > 0 AS fails FROM {{rule_verdicts}}),
records AS (FROM judged WHERE NOT fails),
stays AS {{stays_of_records}}
SELECT * EXCLUDE (readmissions, unique_diagnoses, prev_month_admissions) FROM {{gold_report_of_stays}}
UNION ALL BY NAME
SELECT 'bronze' AS table_name, hospital_id, count(*) AS stays FROM judged GROUP BY ALL
UNION ALL BY NAME
SELECT 'quarantine' AS table_name, hospital_id, count(*) AS stays FROM judged WHERE fails GROUP BY ALL
UNION ALL BY NAME
SELECT 'silver' AS table_name, hospital_id, count(*) AS stays FROM stays GROUP BY ALL
