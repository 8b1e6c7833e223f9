SELECT
    CAST(row_number() OVER (
        ORDER BY total_cases DESC, diagnosis_code NULLS LAST, diagnosis_desc NULLS LAST, department NULLS LAST
    ) AS INTEGER) AS rank_no,
    diagnosis_code, diagnosis_desc, department, total_cases,
    100 * total_cases / sum(total_cases) OVER () AS share_pct
FROM {{gold_treatment_outcomes}}
QUALIFY rank_no <= 50
