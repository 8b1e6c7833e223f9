WITH described AS (
    SELECT *, year(admission_date) AS y, month(admission_date) AS m
    FROM {{stays}} LEFT JOIN (SELECT hospital_id, region FROM hospitals) USING (hospital_id)
),
by_month AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY y, m, hospital_id, department, gender) >= 5 AS fits_0
    FROM described
),
by_year AS (
    SELECT *, fits_0 OR count(DISTINCT patient_id) OVER alike >= 5 AS fits_1
    FROM by_month
    WINDOW alike AS (PARTITION BY fits_0, y, hospital_id, department, gender)
),
by_region AS (
    SELECT *, fits_1 OR count(DISTINCT patient_id) OVER alike >= 5 AS fits_2
    FROM by_year
    WINDOW alike AS (PARTITION BY fits_1, y, region, department, gender)
),
by_department AS (
    SELECT *, fits_2 OR count(DISTINCT patient_id) OVER (PARTITION BY fits_2, y, department) >= 5 AS fits_3
    FROM by_region
),
classed AS (
    SELECT
        patient_id, left(diagnosis_code, 3) AS diagnosis_category, readmission_flag,
        if(fits_3, y, NULL) AS y, if(fits_0, m, NULL) AS m,
        if(fits_2, region, NULL) AS region, if(fits_1, hospital_id, NULL) AS hospital_id,
        if(fits_3, department, NULL) AS department, if(fits_2, gender, NULL) AS gender,
        list_position([fits_0, fits_1, fits_2, fits_3, true], true) - 1 AS level
    FROM by_department
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY level, y, m, region, hospital_id, department, gender) AS size
    FROM classed
),
topped_up AS (
    SELECT
        *,
        (SELECT count(DISTINCT patient_id) NOT BETWEEN 1 AND 4 FROM classed WHERE level = 4) OR rank() OVER (
            ORDER BY
                level = 4, level DESC, size, y, m, region NULLS FIRST, hospital_id NULLS FIRST,
                department, gender NULLS FIRST
        ) > 1 AS stays_put
    FROM sized
)
SELECT
    CAST(if(stays_put, y, NULL) AS INTEGER) AS admission_year, CAST(if(stays_put, m, NULL) AS INTEGER) AS admission_month,
    if(stays_put, region, NULL) AS region, if(stays_put, hospital_id, NULL) AS hospital_id,
    if(stays_put, department, NULL) AS department, if(stays_put, gender, NULL) AS gender,
    diagnosis_category, readmission_flag, CAST(if(stays_put, level, 4) AS INTEGER) AS generalization
FROM topped_up
