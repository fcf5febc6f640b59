SELECT response_id,
       city || ',' || country AS city,
       CASE WHEN reject_reason IS NULL THEN to_timestamp(dt) END AS record_ts,
       CASE WHEN reject_reason IS NULL THEN printf('%.2f', raw_mm)::DOUBLE END AS rainfall_mm,
       reject_reason
FROM {{parsed_responses}}
