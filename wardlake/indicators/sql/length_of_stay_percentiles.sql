SELECT
    hospital_id, department, len(lengths) AS stays,
    lengths[(25 * stays + 99) // 100] AS p25_days, lengths[(50 * stays + 99) // 100] AS p50_days,
    lengths[(75 * stays + 99) // 100] AS p75_days, lengths[(95 * stays + 99) // 100] AS p95_days,
    lengths[-1] AS max_days,
    len([days FOR days IN lengths IF days > p75_days + 3 * (p75_days - p25_days)]) AS long_outliers
FROM (
    SELECT hospital_id, department, list_sort(list(length_of_stay_days)) AS lengths
    FROM {{stays}}
    WHERE length_of_stay_days >= 0
    GROUP BY ALL
)
