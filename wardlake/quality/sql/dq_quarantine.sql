SELECT
    record_id, hospital_id, source_file,
    array_to_string([verdict.name FOR verdict IN verdicts IF verdict.fails], ',') AS failed_rules
FROM {{rule_verdicts}}
WHERE failed_rules <> ''
