WITH marked AS (
    SELECT *, attempt = max(attempt) OVER (PARTITION BY run_ts) AS is_last
    FROM {{parsed_responses}}
)
SELECT run_ts,
       count(DISTINCT attempt) AS attempts,
       count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(reject_reason) FILTER (http_status = 200) AS bad_bodies,
       count(DISTINCT (city, country)) FILTER (reject_reason IS NOT NULL) AS failed_places,
       CASE
           WHEN count(reject_reason) = 0 THEN 'clean'
           WHEN count(reject_reason) FILTER (is_last) = 0 THEN 'recovered'
           ELSE 'lost'
       END AS outcome
FROM marked
GROUP BY run_ts
