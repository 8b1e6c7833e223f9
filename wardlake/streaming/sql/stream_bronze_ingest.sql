FROM {{bronze_ingest_csv}}
