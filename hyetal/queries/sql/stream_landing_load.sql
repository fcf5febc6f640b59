SELECT city, record_ts, rainfall_mm, modified_at AS ingestion_ts FROM {{loadable_files}}
