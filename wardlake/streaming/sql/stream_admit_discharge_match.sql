SELECT
    *,
    CASE WHEN admitted_at IS NULL THEN 'discharge_only' WHEN discharged_at IS NULL THEN 'admit_only' ELSE 'matched' END
        AS status,
    date_diff('second', admitted_at, discharged_at) AS stay_seconds
FROM (
    SELECT
        hospital_id, visit_number, min(sent_at) FILTER (event_type = 'A01') AS admitted_at,
        min(sent_at) FILTER (event_type = 'A03') AS discharged_at
    FROM {{hl7_messages}}
    WHERE hospital_id IS NOT NULL AND visit_number IS NOT NULL AND sent_at IS NOT NULL
        AND event_type IN ('A01', 'A03')
    GROUP BY ALL
)
