WITH followed AS (
    SELECT
        department,
        coalesce(next_admission <= DATE '2024-12-31', false) AS is_event,
        if(is_event, next_admission, DATE '2024-12-31') - discharge_date AS days,
        CAST(unnest(range(91)) AS INTEGER) AS day_no
    FROM (
        SELECT *, lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) AS next_admission
        FROM {{stays}}
    )
    WHERE discharge_date BETWEEN admission_date AND DATE '2024-12-31'
        AND (next_admission IS NULL OR next_admission >= discharge_date)
)
SELECT
    *,
    product(if(at_risk = 0, 1, 1 - readmitted / greatest(at_risk, 1))) OVER (PARTITION BY department ORDER BY day_no)
        AS not_readmitted
FROM (
    SELECT
        department, day_no, count(*) FILTER (days >= day_no) AS at_risk,
        count(*) FILTER (is_event AND days = day_no) AS readmitted
    FROM followed
    GROUP BY ALL
)
