SELECT * EXCLUDE (file_id)
FROM {{hl7_messages}}
