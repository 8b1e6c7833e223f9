SELECT
    hospital_id, flagged,
    CAST(row_number() OVER (
        PARTITION BY hospital_id, flagged
        ORDER BY sha256('review-1|' || patient_id || '|' || strftime(admission_date, '%Y-%m-%d'))
    ) AS INTEGER) AS draw_no,
    patient_id, admission_date, count(*) OVER (PARTITION BY hospital_id, flagged) AS stratum_stays
FROM {{stays}}
QUALIFY draw_no <= 10
