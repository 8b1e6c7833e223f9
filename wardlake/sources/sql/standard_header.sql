SELECT [
    'patient_id', 'first_name', 'last_name', 'date_of_birth', 'gender', 'contact_number', 'email',
    'admission_date', 'discharge_date', 'department', 'diagnosis_code', 'diagnosis_desc',
    'attending_doctor', 'hospital_id', 'readmission_flag'
]
