WITH positions AS (
    SELECT city || ',' || country AS place,
           TRY_CAST(document ->> '$.coord.lat' AS DOUBLE) AS lat,
           TRY_CAST(document ->> '$.coord.lon' AS DOUBLE) AS lon
    FROM {{json_bodies}}
    WHERE http_status = 200
      AND json_type(document, '$.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND json_type(document, '$.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY place ORDER BY run_ts DESC, attempt DESC, response_id DESC
    ) = 1
), cities AS (
    SELECT place AS city, lat, lon FROM positions WHERE place IN (SELECT city FROM rainfall)
), neighbours AS (
    SELECT a.city, b.city AS neighbour,
           sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
               AS haversine,
           greatest(round(2 * 6371000 * asin(sqrt(least(haversine, 1)))), 1) AS metres
    FROM cities AS a JOIN cities AS b ON a.city != b.city
    QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY metres, neighbour) <= 5
), totals AS (
    SELECT city, hour_ts::DATE AS day, sum(rainfall_mm) AS total_mm
    FROM {{plausible_hours}}
    GROUP BY ALL
), missing AS (
    SELECT * FROM {{city_calendar}} SEMI JOIN cities USING (city) ANTI JOIN totals USING (city, day)
)
SELECT missing.city, missing.day, count(total_mm) AS donors,
       sum(total_mm / metres ^ 2) / sum(1 / metres ^ 2) FILTER (total_mm IS NOT NULL) AS estimate_mm
FROM missing
LEFT JOIN neighbours USING (city)
LEFT JOIN totals ON totals.city = neighbour AND totals.day = missing.day
GROUP BY ALL
