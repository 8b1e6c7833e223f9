WITH latest AS (
    FROM {{hl7_messages}}
    WHERE hospital_id IS NOT NULL AND visit_number IS NOT NULL AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hospital_id, visit_number
        ORDER BY sent_at DESC, control_id DESC NULLS LAST, file_id DESC, message_no DESC
    ) = 1
)
SELECT
    hospital_id, visit_number, sha256(patient_id) AS patient_id, admission_date, discharge_date,
    upper(trim(department, ' ')) AS department, trim(diagnosis_code, ' ') AS diagnosis_code, event_type, sent_at
FROM latest
WHERE event_type IS DISTINCT FROM 'A11'
