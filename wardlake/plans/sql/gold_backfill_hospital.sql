FROM {{gold_admission_trends}}
WHERE hospital_id = 'H007'
UNION ALL
FROM (
    WITH records AS (FROM patient_raw WHERE ingestion_timestamp < TIMESTAMP '2024-07-01'),
    stays AS {{stays_of_records}}
    FROM {{trends_of_stays}}
)
WHERE hospital_id IS DISTINCT FROM 'H007'
