WITH after_load AS (
    SELECT DISTINCT city, ingestion_ts,
           max(record_ts) OVER so_far AS newest_ts,
           arg_max(rainfall_mm, record_ts) OVER so_far AS newest_mm
    FROM rainfall
    WHERE ingestion_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY city ORDER BY ingestion_ts)
)
SELECT request_id,
       newest_ts AS record_ts,
       newest_mm AS rainfall_mm,
       (epoch_us(requested_at) - epoch_us(newest_ts)) / 1e6 AS age_seconds
FROM dashboard_requests AS r
ASOF LEFT JOIN after_load AS l ON l.city = r.city AND requested_at >= ingestion_ts
