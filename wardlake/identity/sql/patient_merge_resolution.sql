-- Walks every chain one pointer at a time, until it ends or meets an id for the second time.
WITH RECURSIVE pointers AS (
    SELECT
        sha256(prior_patient_id) AS retired,
        sha256(arg_max(surviving_patient_id, (merged_at, merge_id))) AS successor
    FROM patient_merges
    WHERE prior_patient_id <> surviving_patient_id AND 'UNKNOWN' NOT IN (prior_patient_id, surviving_patient_id)
    GROUP BY ALL
),
walks AS (
    SELECT [retired] AS visited, successor AS reached FROM pointers
    UNION ALL
    SELECT list_append(visited, reached), successor
    FROM walks
    JOIN pointers ON retired = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT
    visited[1] AS patient_id,
    if(in_cycle, list_min(visited[list_position(visited, reached):]), reached) AS survivor_id,
    CAST(if(in_cycle, NULL, len(visited)) AS INTEGER) AS hops,
    in_cycle
FROM (SELECT *, list_contains(visited, reached) AS in_cycle FROM walks)
WHERE in_cycle OR reached NOT IN (SELECT retired FROM pointers)
