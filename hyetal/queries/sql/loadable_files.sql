-- The earliest sound landing file of each key.
WITH rounded AS (
    SELECT * REPLACE (TRY_CAST(printf('%.2f', rainfall_mm) AS DECIMAL(6, 2)) AS rainfall_mm)
    FROM {{parsed_files}}
    WHERE shape = 'current' OR country IS NOT NULL
)
SELECT city, record_ts, rainfall_mm, file_name, modified_at
FROM rounded
WHERE length(city) <= 64 AND record_ts IS NOT NULL AND rainfall_mm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, record_ts ORDER BY modified_at, file_name) = 1
