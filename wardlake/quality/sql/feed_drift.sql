WITH counts AS (
    SELECT *, count(*) AS seen
    FROM (
        SELECT
            hospital_id,
            CAST(date_trunc('month', ingestion_timestamp) AS DATE) AS month_start,
            unnest(['gender', 'department', 'readmission_flag']) AS column_name,
            unnest([gender, department, readmission_flag]) AS value
        FROM patient_raw
    )
    GROUP BY ALL
),
compared AS (
    SELECT
        now.*,
        CAST(sum(past.seen) AS BIGINT) AS baseline_records,
        sum(if(past.value IS NOT DISTINCT FROM now.value, past.seen, 0)) AS earlier
    FROM counts AS now
    JOIN counts AS past
        ON past.hospital_id IS NOT DISTINCT FROM now.hospital_id AND past.column_name = now.column_name
        AND date_diff('month', past.month_start, now.month_start) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT
    hospital_id, column_name, month_start, records, baseline_records,
    CAST(sum(if(earlier = 0, seen, 0)) AS BIGINT) AS new_value_records,
    100 * sum(greatest(seen * baseline_records - earlier * records, 0)) / (records * baseline_records) AS shift_pct,
    shift_pct > 50 * sqrt(count(*) * (1 / records + 1 / baseline_records)) + 10 AS alert
FROM (
    SELECT *, CAST(sum(seen) OVER (PARTITION BY hospital_id, column_name, month_start) AS BIGINT) AS records
    FROM compared
)
GROUP BY hospital_id, column_name, month_start, records, baseline_records
