WITH stays AS {{csv_stays}}
SELECT * EXCLUDE (readmissions, unique_diagnoses, prev_month_admissions)
FROM {{gold_report_of_stays}}
