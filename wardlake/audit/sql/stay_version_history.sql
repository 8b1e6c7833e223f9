WITH records AS (FROM patient_raw),
per_load AS (
    SELECT
        patient_id, admission_date, ingestion_timestamp,
        arg_max(struct_pack(department, diagnosis_code, discharge_date, hospital_id, readmission_flag), record_id)
            AS state
    FROM {{complete_records}}
    GROUP BY ALL
),
openings AS (
    FROM per_load
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY patient_id, admission_date ORDER BY ingestion_timestamp
    )
)
SELECT
    patient_id, admission_date, CAST(row_number() OVER in_time AS INTEGER) AS version_no, state.*,
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY patient_id, admission_date ORDER BY ingestion_timestamp)
