-- Each row of "stays" beside the patient's previous one.
SELECT
    *,
    lag(hospital_id) OVER timeline AS previous_hospital_id,
    lag(diagnosis_code) OVER timeline AS previous_code,
    CAST(admission_date - lag(discharge_date) OVER timeline AS INTEGER) AS gap_days,
    coalesce(gap_days BETWEEN 0 AND 30, false) AS is_return
FROM stays
WINDOW timeline AS (PARTITION BY patient_id ORDER BY admission_date)
