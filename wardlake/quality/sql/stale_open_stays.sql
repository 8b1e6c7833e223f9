WITH stays AS (FROM {{stays}} WHERE admission_date <= DATE '2025-01-01')
SELECT *, if(next_admission IS NULL, 'overdue', 'admitted_again') AS reason
FROM (
    SELECT
        patient_id, admission_date, hospital_id, department,
        CAST(DATE '2025-01-01' - admission_date AS INTEGER) AS days_open,
        (
            SELECT min(later.admission_date)
            FROM stays AS later
            WHERE later.patient_id = stay.patient_id AND later.admission_date > stay.admission_date
                AND later.patient_id <> sha256('UNKNOWN')
        ) AS next_admission
    FROM stays AS stay
    WHERE discharge_date IS NULL
)
WHERE next_admission IS NOT NULL OR days_open > 90
