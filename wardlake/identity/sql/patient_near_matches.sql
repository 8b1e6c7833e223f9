-- DuckDB measures edit distance in bytes, so each pair's characters are first mapped to ASCII ones.
WITH people AS (
    SELECT
        sha256(patient_id) AS id, nullif(date_of_birth, DATE '1900-01-01') AS born,
        nullif(lower(trim(first_name, ' ')), '') AS given, nullif(lower(trim(last_name, ' ')), '') AS surname
    FROM patient_raw
    WHERE trim(patient_id, ' ') <> '' AND patient_id <> 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
),
pairs AS (
    SELECT
        one.id AS patient_a, other.id AS patient_b,
        array_to_string(list_sort(list_distinct(string_split(one.surname || other.surname, ''))), '') AS used,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS plain,
        levenshtein(translate(one.surname, used, plain), translate(other.surname, used, plain)) AS edits
    FROM people AS one
    JOIN people AS other USING (born, given)
    WHERE one.id < other.id
)
SELECT patient_a, patient_b, CAST(edits AS INTEGER) AS distance
FROM pairs
WHERE edits <= 2
