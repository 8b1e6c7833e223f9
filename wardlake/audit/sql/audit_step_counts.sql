WITH totals AS (
    SELECT
        (SELECT count(*) FROM patient_raw) AS all_rows,
        count(*) AS complete,
        count(*) FILTER (
            gender <> upper(trim(gender, ' ')) OR department <> upper(trim(department, ' '))
            OR diagnosis_code <> trim(diagnosis_code, ' ') OR coalesce(readmission_flag, '') NOT IN ('Y', 'N')
        ) AS respelled,
        count(discharge_date) AS discharged,
        count(DISTINCT (patient_id, admission_date)) AS stays
    FROM patient_raw
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND department IS NOT NULL
)
SELECT
    unnest([1, 2, 3, 4, 5, 6]) AS step_no,
    unnest(['read', 'drop_incomplete', 'normalize', 'length_of_stay', 'mask', 'deduplicate']) AS step_name,
    unnest([all_rows, all_rows, complete, complete, complete, complete]) AS rows_in,
    unnest([all_rows, complete, complete, complete, complete, stays]) AS rows_out,
    unnest([0, 0, respelled, discharged, complete, 0]) AS rows_changed
FROM totals
