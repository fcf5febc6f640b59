SELECT response_id, city,
       dt AS "timestamp",
       strftime(to_timestamp(dt), '%Y-%m-%dT%H:%M:%SZ') AS datetime_iso,
       raw_mm AS rainfall_mm
FROM {{parsed_responses}}
WHERE reject_reason IS NULL
