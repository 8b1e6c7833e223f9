WITH daily AS (SELECT hospital_id, admission_date, count(*) AS admissions FROM {{stays}} GROUP BY ALL),
compared AS (
    SELECT
        today.*,
        coalesce(sum(past.admissions), 0) AS total,
        28 * coalesce(sum(past.admissions * past.admissions), 0) - total * total AS spread
    FROM daily AS today
    LEFT JOIN daily AS past
        ON past.hospital_id IS NOT DISTINCT FROM today.hospital_id
        AND past.admission_date BETWEEN today.admission_date - 28 AND today.admission_date - 1
    GROUP BY today.hospital_id, today.admission_date, today.admissions
)
SELECT hospital_id, admission_date, admissions, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd
FROM compared
WHERE admissions >= 3 AND 28 * admissions > total
    AND (28 * admissions - total) * (28 * admissions - total) > 9 * spread
