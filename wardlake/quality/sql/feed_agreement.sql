WITH from_csv AS {{csv_stays}},
from_hl7 AS (
    WITH records AS (SELECT *, [file_id, message_no] AS record_id FROM {{hl7_messages}})
    FROM {{stays_of_records}}
),
paired AS (
    SELECT csv, hl7, csv.patient_id IS NOT NULL AS in_csv, hl7.patient_id IS NOT NULL AS in_hl7,
        in_csv AND in_hl7 AS shared
    FROM from_csv AS csv
    FULL JOIN from_hl7 AS hl7 ON csv.patient_id = hl7.patient_id AND csv.admission_date = hl7.admission_date
)
SELECT
    if(in_csv, csv.hospital_id, hl7.hospital_id) AS hospital_id,
    count(*) FILTER (NOT in_hl7) AS csv_only,
    count(*) FILTER (NOT in_csv) AS hl7_only,
    count(*) FILTER (shared) AS in_both,
    count(*) FILTER (shared AND csv.department IS DISTINCT FROM hl7.department) AS department_differs,
    count(*) FILTER (shared AND csv.diagnosis_code IS DISTINCT FROM hl7.diagnosis_code) AS diagnosis_code_differs,
    count(*) FILTER (shared AND csv.discharge_date IS DISTINCT FROM hl7.discharge_date) AS discharge_date_differs,
    count(*) FILTER (shared AND csv.hospital_id IS DISTINCT FROM hl7.hospital_id) AS hospital_id_differs,
    count(*) FILTER (shared AND csv.readmission_flag <> hl7.readmission_flag) AS readmission_flag_differs
FROM paired
GROUP BY ALL
