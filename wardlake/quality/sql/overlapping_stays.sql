WITH stays AS {{stays}}
SELECT
    patient_id, earlier.admission_date AS first_admission, later.admission_date AS second_admission,
    earlier.hospital_id AS first_hospital_id, later.hospital_id AS second_hospital_id,
    CAST(greatest(0, least(earlier.discharge_date, later.discharge_date) - later.admission_date) AS INTEGER)
        AS overlap_days
FROM stays AS earlier
JOIN stays AS later USING (patient_id)
WHERE later.admission_date > earlier.admission_date AND later.admission_date < earlier.discharge_date
