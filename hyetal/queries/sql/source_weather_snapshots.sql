WITH last_answers AS (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (
        PARTITION BY city, country ORDER BY run_ts DESC, attempt DESC, response_id DESC
    ) = 1
)
SELECT city, country, city || ',' || country AS place, http_status, body,
       http_status IS NOT DISTINCT FROM 200 AS ok,
       bool_and(ok) OVER () AS round_ok
FROM (SELECT DISTINCT city, country FROM locations) LEFT JOIN last_answers USING (city, country)
