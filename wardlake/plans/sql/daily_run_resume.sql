WITH stays AS {{csv_stays}}
SELECT table_name, row_count, stays FROM {{gold_totals_of_stays}}
UNION ALL
SELECT 'bronze', count(*), NULL FROM {{bronze_ingest_csv}}
UNION ALL
SELECT 'silver', count(*), count(*) FROM stays
