WITH renaming AS (
    SELECT sha256(id) AS old, sha256('key-2:' || id) AS new
    FROM (
        SELECT patient_id AS id FROM patient_raw
        UNION SELECT prior_patient_id FROM patient_merges
        UNION SELECT surviving_patient_id FROM patient_merges
    )
)
SELECT
    'silver' AS table_name, new AS patient_id, admission_date, discharge_date, hospital_id, department,
    diagnosis_code, readmission_flag
FROM {{stays}} AS stay JOIN renaming ON old = stay.patient_id
UNION ALL BY NAME
SELECT 'cross_reference' AS table_name, retired.new AS patient_id, surviving.new AS survivor_id, hops, in_cycle
FROM {{patient_merge_resolution}} AS merged
JOIN renaming AS retired ON retired.old = merged.patient_id
JOIN renaming AS surviving ON surviving.old = merged.survivor_id
