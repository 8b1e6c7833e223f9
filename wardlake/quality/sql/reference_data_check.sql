WITH judged AS (
    SELECT
        hospital_id,
        CASE
            WHEN coalesce(diagnosis_code, '') = '' THEN 'missing'
            WHEN diagnosis_code NOT IN (SELECT diagnosis_code FROM diagnosis_codes) THEN 'unknown'
            WHEN EXISTS (
                FROM diagnosis_codes AS code
                WHERE code.diagnosis_code = stay.diagnosis_code
                    AND admission_date BETWEEN valid_from AND coalesce(valid_to, admission_date)
            ) THEN 'valid'
            ELSE 'out_of_period'
        END AS standing
    FROM {{stays}} AS stay
)
SELECT
    hospital_id, coalesce(hospital_id IN (SELECT hospital_id FROM hospitals), false) AS hospital_known,
    count(*) AS stays,
    count(*) FILTER (standing = 'missing') AS missing_code,
    count(*) FILTER (standing = 'unknown') AS unknown_code,
    count(*) FILTER (standing = 'valid') AS valid_code,
    count(*) FILTER (standing = 'out_of_period') AS out_of_period_code
FROM judged
GROUP BY hospital_id
