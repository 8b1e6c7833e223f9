-- Every value of the source columns of bronze, as text, beside its row's stay and recency.
FROM (
    SELECT
        record_id, ingestion_timestamp,
        if(patient_id IS NULL OR admission_date IS NULL OR department IS NULL, NULL, (patient_id, admission_date))
            AS stay,
        CAST(COLUMNS(* EXCLUDE (record_id, ingestion_timestamp, source_file, layer, data_source)) AS VARCHAR)
    FROM patient_raw
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, ingestion_timestamp, stay))))
