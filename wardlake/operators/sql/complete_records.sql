-- The rows of "records" that can be part of a stay, normalised and with their pseudonym.
SELECT
    * REPLACE (
        sha256(patient_id) AS patient_id,
        upper(trim(gender, ' ')) AS gender,
        upper(trim(department, ' ')) AS department,
        trim(diagnosis_code, ' ') AS diagnosis_code,
        if(upper(trim(readmission_flag, ' ')) IN ('YES', 'Y', '1'), 'Y', 'N') AS readmission_flag
    ),
    CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay_days
FROM records
WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL
