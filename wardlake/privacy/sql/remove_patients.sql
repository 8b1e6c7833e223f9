WITH listed AS (
    SELECT DISTINCT sha256(patient_id) AS patient_id
    FROM patient_raw
    WHERE nullif(upper(trim(patient_id, ' ')), '') IN (SELECT upper(trim(patient_id, ' ')) FROM removal_requests)
),
stored AS (
    SELECT 'bronze' AS layer, hospital_id, sha256(patient_id) AS patient_id FROM patient_raw
    UNION ALL
    SELECT 'silver', hospital_id, patient_id FROM {{stays}}
)
SELECT
    layer, hospital_id, count(*) AS rows_before, count(listed.patient_id) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM stored
LEFT JOIN listed ON listed.patient_id = stored.patient_id
GROUP BY layer, hospital_id
