FROM {{silver_patient_clean}}
