WITH stays AS {{stays}},
network AS (SELECT department, count(*) FILTER (flagged) / count(*) AS share FROM stays GROUP BY ALL),
wards AS (SELECT hospital_id, department, count(*) AS size, count(*) FILTER (flagged) AS hits FROM stays GROUP BY ALL)
SELECT
    hospital_id, department, size AS stays, 100 * hits / size AS readmission_rate_pct, 100 * share AS network_rate_pct,
    (hits - size * share) / nullif(sqrt(size * share * (1 - share)), 0) AS z_score,
    CASE
        WHEN size * share < 5 OR size * (1 - share) < 5 THEN 'too_few'
        WHEN abs(z_score) <= 3 THEN 'within'
        ELSE if(z_score > 0, 'above', 'below')
    END AS standing
FROM wards JOIN network USING (department)
