-- Every id is handed on from neighbour to neighbour for as long as it is the lesser one.
WITH RECURSIVE details AS (
    SELECT DISTINCT
        sha256(patient_id) AS id,
        nullif(date_of_birth, DATE '1900-01-01') AS born,
        if(email LIKE '%@%', nullif(lower(trim(email, ' ')), 'none@none.invalid'), NULL) AS mail,
        nullif(nullif(regexp_extract(regexp_replace(contact_number, '[^0-9]', '', 'g'), '\d{10}$'), ''), '0000000000')
            AS phone
    FROM patient_raw
    WHERE trim(patient_id, ' ') <> '' AND patient_id <> 'UNKNOWN'
),
spokes AS (
    SELECT id, min(id) OVER (PARTITION BY born, contact) AS hub
    FROM (SELECT id, born, unnest([mail, phone]) AS contact FROM details)
    WHERE born IS NOT NULL AND contact IS NOT NULL
),
links AS (SELECT id, hub AS neighbour FROM spokes UNION SELECT hub, id FROM spokes),
reachable AS (
    SELECT id, id AS member FROM details
    UNION
    SELECT neighbour, member FROM reachable JOIN links USING (id) WHERE member < neighbour
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id AS patient_id, min(member) AS cluster_id FROM reachable GROUP BY ALL)
