WITH reports AS (
    WITH records AS (FROM patient_raw)
    SELECT DISTINCT patient_id, admission_date, hospital_id FROM {{complete_records}}
)
SELECT
    winner.hospital_id AS kept_hospital_id, reports.hospital_id AS dropped_hospital_id, count(*) AS stays,
    min(admission_date) AS first_admission, max(admission_date) AS last_admission
FROM {{stays}} AS winner
JOIN reports USING (patient_id, admission_date)
WHERE winner.hospital_id <> reports.hospital_id
GROUP BY ALL
