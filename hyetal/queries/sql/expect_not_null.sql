SELECT *, unexpected_count = 0 AS success
FROM (
    SELECT unnest(['city', 'record_ts', 'rainfall_mm']) AS column_name,
           count(*) AS element_count,
           count(*) - unnest([count(city), count(record_ts), count(rainfall_mm)])
               AS unexpected_count
    FROM arrivals
)
