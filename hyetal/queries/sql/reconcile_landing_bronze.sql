WITH landed AS (
    SELECT city, record_ts, printf('%.2f', rainfall_mm)::DOUBLE AS landed_mm
    FROM {{parsed_files}}
    WHERE shape = 'current' AND city IS NOT NULL AND record_ts IS NOT NULL
      AND rainfall_mm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, record_ts ORDER BY modified_at DESC, file_name DESC
    ) = 1
)
SELECT city,
       count(*) FILTER (landed_mm = rainfall_mm::DOUBLE) AS matching,
       count(*) FILTER (landed_mm <> rainfall_mm::DOUBLE) AS differing,
       count(*) FILTER (rainfall_mm IS NULL) AS not_loaded,
       count(*) FILTER (landed_mm IS NULL) AS not_landed
FROM landed FULL JOIN rainfall USING (city, record_ts)
GROUP BY city
