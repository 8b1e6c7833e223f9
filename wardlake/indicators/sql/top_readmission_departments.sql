SELECT
    CAST(row_number() OVER (
        ORDER BY readmission_rate_pct DESC, total_patients DESC, hospital_id NULLS LAST, department NULLS LAST
    ) AS INTEGER) AS rank_no,
    hospital_id, department, total_patients, readmission_rate_pct
FROM {{gold_readmission_rates}}
WHERE total_patients >= 10
QUALIFY rank_no <= 20
