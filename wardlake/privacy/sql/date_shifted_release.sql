-- The salt is the HMAC-SHA256 of 'shifted:shifted_encounters' under the example salt 'study-a:'.
WITH shifts AS (
    SELECT DISTINCT
        record_id, 'b9edd77482032a5f147345be7e8f19565602084a2b780ee66014db6e54b12ed9' AS salt,
        sha256(salt || patient_id) AS patient, sha256(salt || attending_doctor) AS doctor,
        7 * (CAST('0x' || left(sha256('shift:' || salt || patient_id), 7) AS INTEGER) % 52 + 1) AS days
    FROM patient_raw
)
SELECT * EXCLUDE (record_id, salt, patient, doctor, days) REPLACE (
    patient AS patient_id,
    doctor AS attending_doctor,
    admission_date - days AS admission_date,
    discharge_date - days AS discharge_date
)
FROM {{mask_by_policy}} JOIN shifts USING (record_id)
