WITH loads AS (
    SELECT ingestion_ts AS load_ts, count(*) AS loaded
    FROM rainfall
    WHERE ingestion_ts IS NOT NULL
    GROUP BY 1
), stays AS (
    -- Readings by the first and the last load that checks them.
    SELECT ingestion_ts AS first_load, load_ts AS last_load,
           count(*) AS readings, count(*) FILTER (is_bad) AS bad
    FROM {{judged_readings}} ASOF JOIN loads ON record_ts + INTERVAL 24 HOUR >= load_ts
    GROUP BY 1, 2
)
SELECT load_ts, loaded,
       coalesce(sum(readings), 0)::BIGINT AS element_count,
       coalesce(sum(bad), 0)::BIGINT AS unexpected_count,
       unexpected_count = 0 AS success
FROM loads LEFT JOIN stays ON load_ts BETWEEN first_load AND last_load
GROUP BY load_ts, loaded
