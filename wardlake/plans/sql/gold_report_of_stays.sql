-- The three gold tables over "stays", under shared column names.
SELECT
    'admission_trends' AS table_name, hospital_id, department, admission_year, admission_month,
    NULL AS diagnosis_code, NULL AS diagnosis_desc,
    total_admissions AS stays, avg_length_of_stay AS avg_days, mom_growth_pct AS pct, NULL AS category,
    NULL AS readmissions, unique_diagnoses, prev_month_admissions
FROM {{trends_of_stays}}
UNION ALL
SELECT
    'readmission_rates', hospital_id, department, NULL, NULL, NULL, NULL,
    total_patients, NULL, readmission_rate_pct, risk_category, readmitted_patients, NULL, NULL
FROM {{rates_of_stays}}
UNION ALL
SELECT
    'treatment_outcomes', NULL, department, NULL, NULL, diagnosis_code, diagnosis_desc,
    total_cases, avg_los_days, outcome_score, outcome_category, readmissions, NULL, NULL
FROM {{outcomes_of_stays}}
