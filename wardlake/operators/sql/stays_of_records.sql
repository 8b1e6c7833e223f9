-- The winning row of each stay in "records".
SELECT *, readmission_flag = 'Y' AS flagged
FROM {{complete_records}}
QUALIFY row_number() OVER (
    PARTITION BY patient_id, admission_date ORDER BY ingestion_timestamp DESC, record_id DESC
) = 1
