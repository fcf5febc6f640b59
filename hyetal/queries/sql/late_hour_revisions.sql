WITH after_load AS (
    SELECT DISTINCT city, date_trunc('hour', record_ts) AS hour_ts, ingestion_ts,
           min(record_ts) OVER so_far AS new_record_ts,
           arg_min(rainfall_mm, record_ts) OVER so_far AS new_mm
    FROM rainfall
    WHERE ingestion_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY city, date_trunc('hour', record_ts) ORDER BY ingestion_ts)
)
SELECT city, hour_ts, ingestion_ts,
       lag(new_record_ts) OVER loads AS old_record_ts,
       lag(new_mm) OVER loads AS old_mm,
       new_record_ts, new_mm
FROM after_load
WINDOW loads AS (PARTITION BY city, hour_ts ORDER BY ingestion_ts)
QUALIFY old_record_ts <> new_record_ts
