SELECT lower(city) || '_' || dt || '.json' AS file_name,
       city || ',' || country AS city,
       strftime(to_timestamp(dt), '%Y-%m-%d %H:%M:%S+00:00') AS record_ts,
       printf('%.2f', raw_mm)::DOUBLE AS rainfall_mm
FROM {{parsed_responses}}
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY run_ts DESC, attempt DESC, response_id DESC
) = 1
