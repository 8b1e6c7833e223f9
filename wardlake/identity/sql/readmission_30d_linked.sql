WITH unlinked AS (
    WITH stays AS {{stays}}
    SELECT hospital_id, count(*) AS stays, count(*) FILTER (is_return) AS readmissions
    FROM {{returns_of_stays}}
    GROUP BY ALL
),
linked AS (
    WITH stays AS (
        SELECT coalesce(survivor_id, stay.patient_id) AS patient_id, stay.* EXCLUDE (patient_id)
        FROM {{stays}} AS stay
        LEFT JOIN {{patient_merge_resolution}} USING (patient_id)
        QUALIFY row_number() OVER (
            PARTITION BY coalesce(survivor_id, stay.patient_id), admission_date
            ORDER BY ingestion_timestamp DESC, record_id DESC
        ) = 1
    )
    SELECT hospital_id, count(*) AS stays, count(*) FILTER (is_return) AS readmissions
    FROM {{returns_of_stays}}
    GROUP BY ALL
)
SELECT unlinked.*, coalesce(linked.stays, 0) AS linked_stays, coalesce(linked.readmissions, 0) AS linked_readmissions
FROM unlinked
LEFT JOIN linked ON linked.hospital_id IS NOT DISTINCT FROM unlinked.hospital_id
