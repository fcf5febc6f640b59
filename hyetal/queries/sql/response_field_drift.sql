WITH bodies AS (
    SELECT run_ts::DATE AS day, document, count(*) OVER (PARTITION BY run_ts::DATE) AS of_day
    FROM {{json_bodies}}
    WHERE http_status = 200 AND document IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(document))) AS field_name FROM bodies
), typed AS (
    SELECT day, of_day, field_name, lower(json_type(document, '/' || field_name)) AS kind
    FROM fields
)
SELECT day, field_name,
       CASE
           WHEN kind IN ('ubigint', 'bigint', 'double') THEN 'number'
           WHEN kind = 'varchar' THEN 'string'
           ELSE kind
       END AS json_type,
       count(*) AS responses,
       count(*) / max(of_day) AS share
FROM typed
GROUP BY 1, 2, 3
