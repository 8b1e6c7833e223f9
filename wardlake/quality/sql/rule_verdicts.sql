-- Each bronze row with the list of rules, in alphabetical order, and whether it fails each.
SELECT
    *,
    [
        {name: 'admitted_after_ingestion', fails: admission_date > CAST(ingestion_timestamp AS DATE)},
        {name: 'born_after_admission', fails: date_of_birth > admission_date},
        {name: 'discharge_before_admission', fails: discharge_date < admission_date},
        {name: 'missing_admission_date', fails: admission_date IS NULL},
        {name: 'missing_department', fails: coalesce(trim(department, ' '), '') = ''},
        {name: 'missing_hospital_id', fails: coalesce(trim(hospital_id, ' '), '') = ''},
        {name: 'missing_patient_id', fails: coalesce(trim(patient_id, ' '), '') = ''},
        {name: 'unknown_flag', fails: upper(trim(readmission_flag, ' ')) NOT IN ('YES', 'Y', '1', 'NO', 'N', '0')}
    ] AS verdicts
FROM patient_raw
