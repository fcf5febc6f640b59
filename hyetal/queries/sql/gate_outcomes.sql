-- What the check after each run of arrivals finds.
WITH counts AS (
    SELECT run_ts, attempted, inserted, accepted,
           count(record_ts) AS checked,
           count(*) FILTER (rainfall_mm NOT BETWEEN 0 AND 500 OR year(record_ts) < 2025)
               AS unexpected
    FROM {{sink_insert_ignore}}
    LEFT JOIN {{bronze_by_run}} ON since <= run_ts AND record_ts >= run_ts - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT run_ts,
       CASE
           WHEN NOT accepted THEN 'refused'
           WHEN unexpected > 0 THEN 'blocked'
           ELSE 'published'
       END AS outcome,
       attempted, inserted,
       CASE WHEN accepted THEN checked END AS checked,
       CASE WHEN accepted THEN unexpected END AS unexpected
FROM counts
