WITH offsets AS (
    SELECT city || ',' || country AS place,
           TRY_CAST(document ->> '$.timezone' AS INT) AS reported
    FROM {{json_bodies}}
    WHERE http_status = 200
      AND json_type(document, '$.timezone') IN ('UBIGINT', 'BIGINT')
      AND reported BETWEEN -50400 AND 50400
    QUALIFY row_number() OVER (
        PARTITION BY place ORDER BY run_ts DESC, attempt DESC, response_id DESC
    ) = 1
)
SELECT city,
       (hour_ts + to_seconds(coalesce(reported, 0)))::DATE AS local_day,
       coalesce(reported, 0) AS offset_seconds,
       count(*) AS hours_with_data,
       sum(rainfall_mm)::DECIMAL(16, 2) AS total_mm
FROM {{hourly_first_reading}} LEFT JOIN offsets ON place = city
GROUP BY 1, 2, 3
