-- A rebuild from both batches. In a full tie the record of the first batch wins.
WITH records AS (
    SELECT * REPLACE ([record_id, 1] AS record_id), false AS is_incoming FROM patient_raw
    UNION ALL BY NAME
    SELECT * REPLACE ([record_id, 0] AS record_id), true AS is_incoming FROM patient_increment
)
FROM {{stays_of_records}}
