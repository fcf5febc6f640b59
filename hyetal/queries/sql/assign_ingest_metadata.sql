SELECT (SELECT coalesce(max(id), 0) FROM rainfall)
           + row_number() OVER (ORDER BY run_ts, arrival_seq) AS id,
       city, record_ts, rainfall_mm,
       run_ts AS ingestion_ts
FROM {{dedup_new_readings}}
