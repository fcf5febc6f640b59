WITH runs AS (
    SELECT *,
           coalesce(
               max(run_ts) FILTER (outcome = 'published') OVER (ORDER BY run_ts), '-infinity'
           ) AS last_pass
    FROM {{gate_outcomes}}
), reigns AS (
    -- A reading stands for its hour from its own load until an earlier reading is loaded.
    SELECT rainfall_mm, since,
           coalesce(min(since) OVER (
               PARTITION BY city, date_trunc('hour', record_ts) ORDER BY record_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 'infinity') AS until
    FROM {{bronze_by_run}}
), spans AS (
    SELECT since, until, count(*) AS hours, sum(rainfall_mm) AS mm FROM reigns GROUP BY ALL
)
SELECT runs.* EXCLUDE (last_pass),
       coalesce(sum(hours), 0)::BIGINT AS silver_rows,
       coalesce(sum(mm), 0)::DECIMAL(16, 2) AS silver_mm
FROM runs LEFT JOIN spans ON since <= last_pass AND last_pass < until
GROUP BY ALL
