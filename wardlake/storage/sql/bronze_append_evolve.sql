FROM patient_raw
UNION ALL BY NAME
FROM patient_increment
