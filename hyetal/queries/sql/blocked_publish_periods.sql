WITH loads AS (
    SELECT *, min(load_ts) FILTER (success) OVER (ORDER BY load_ts DESC) AS reopened_ts
    FROM {{validation_history}}
)
SELECT min(load_ts) AS first_failed_ts,
       max(load_ts) AS last_failed_ts,
       count(*) AS failed_loads,
       sum(loaded)::BIGINT AS rows_held,
       reopened_ts
FROM loads
WHERE NOT success
GROUP BY reopened_ts
