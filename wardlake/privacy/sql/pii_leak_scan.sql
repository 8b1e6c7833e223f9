WITH scanned AS (
    SELECT
        hospital_id,
        [
            CASE WHEN detail <> '' AND contains(lower(diagnosis_desc), lower(detail))
                THEN regexp_matches(diagnosis_desc, '(?i)(^|\PL)' || regexp_escape(detail) || '($|\PL)')
                ELSE false
            END
            FOR detail IN [trim(raw, ' ') FOR raw IN [first_name, last_name, contact_number, email]]
        ] AS leaks,
        regexp_matches(regexp_replace(contact_number, '[0-9]', '', 'g'), '\p{Nd}') AS has_foreign_digit
    FROM {{stays}}
)
SELECT
    hospital_id, count(*) AS stays, count(*) FILTER (leaks[1] OR leaks[2]) AS name_leaks,
    count(*) FILTER (leaks[3]) AS phone_leaks, count(*) FILTER (leaks[4]) AS email_leaks,
    count(*) FILTER (has_foreign_digit) AS unmasked_digits,
    count(*) FILTER (list_bool_or(leaks) OR has_foreign_digit) AS exposed_stays
FROM scanned
GROUP BY ALL
