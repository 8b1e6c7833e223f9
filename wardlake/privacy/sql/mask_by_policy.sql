SELECT * EXCLUDE (ingestion_timestamp, source_file, layer, data_source) REPLACE (
    sha256('study-a:' || patient_id) AS patient_id,
    '***MASKED***' AS first_name,
    '***MASKED***' AS last_name,
    CAST(NULL AS DATE) AS date_of_birth,
    regexp_replace(contact_number, '\p{Nd}', '*', 'g') AS contact_number,
    '***MASKED***' AS email,
    '***MASKED***' AS diagnosis_desc,
    sha256('study-a:' || attending_doctor) AS attending_doctor
)
FROM patient_raw
