SELECT
    patient_id, admission_date, stay.diagnosis_code,
    code.diagnosis_code AS standard_code, description AS standard_desc
FROM {{stays}} AS stay
LEFT JOIN diagnosis_codes AS code
    ON nullif(replace(upper(stay.diagnosis_code), '.', ''), '')
        = replace(upper(trim(code.diagnosis_code, ' ')), '.', '')
    AND admission_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date ORDER BY valid_from DESC, code.diagnosis_code) = 1
