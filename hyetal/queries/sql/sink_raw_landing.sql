SELECT run_ts, attempt,
       count(*) AS responses,
       count(reject_reason) AS unusable,
       count(reject_reason) > 0 AS failed
FROM {{parsed_responses}}
GROUP BY run_ts, attempt
