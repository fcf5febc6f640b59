SELECT city, record_ts, rainfall_mm,
       CASE
           WHEN record_ts >= TIMESTAMPTZ '2025-07-30 18:00:00+00' THEN 'blocking'
           WHEN ingestion_ts IS NULL THEN 'unknown'
           WHEN ingestion_ts > record_ts + INTERVAL 24 HOUR THEN 'never_checked'
           ELSE 'aged_out'
       END AS status,
       record_ts = min(record_ts) OVER (PARTITION BY city, date_trunc('hour', record_ts))
           AS sets_hour
FROM {{judged_readings}}
QUALIFY is_bad
