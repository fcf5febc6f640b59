-- Each response's time and unrounded rain, or the reason against it.
SELECT * EXCLUDE (body, document),
       TRY_CAST(document ->> '$.dt' AS BIGINT) AS dt,
       coalesce(TRY_CAST(document ->> '$.rain.1h' AS DOUBLE), 0) AS raw_mm,
       CASE
           WHEN http_status IS DISTINCT FROM 200 THEN 'http'
           WHEN document IS NULL THEN 'json'
           WHEN (json_type(document, '$.dt') IN ('UBIGINT', 'BIGINT')
                 AND dt BETWEEN 0 AND 253402300799) IS NOT TRUE THEN 'dt'
           WHEN json_type(document, '$.rain') NOT IN ('OBJECT', 'NULL')
             OR json_type(document, '$.rain.1h') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
               THEN 'rain'
       END AS reject_reason
FROM {{json_bodies}}
