WITH stays AS {{stays}}
SELECT patient_id, admission_date, hospital_id, previous_hospital_id, gap_days
FROM {{returns_of_stays}}
WHERE is_return
