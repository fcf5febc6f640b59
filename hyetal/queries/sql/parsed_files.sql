-- The typed fields of each landing file, and the one listed country of a legacy name.
WITH fields AS (
    SELECT file_name, modified_at,
           CASE
               WHEN document IS NULL THEN 'corrupt'
               WHEN (document ->> '$.record_ts') IS NOT NULL THEN 'current'
               ELSE 'legacy'
           END AS shape,
           CASE WHEN json_type(document, '$.city') = 'VARCHAR' THEN document ->> '$.city' END
               AS name,
           CASE
               WHEN shape = 'current' THEN TRY_CAST(document ->> '$.record_ts' AS TIMESTAMPTZ)
               WHEN json_type(document, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                   THEN to_timestamp((document ->> '$.timestamp')::BIGINT)
               WHEN (document ->> '$.timestamp') IS NULL
                   THEN TRY_CAST(document ->> '$.datetime_iso' AS TIMESTAMPTZ)
           END AS record_ts,
           CASE
               WHEN json_type(document, '$.rainfall_mm') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   THEN (document ->> '$.rainfall_mm')::DOUBLE
           END AS rainfall_mm
    FROM {{json_files}}
), countries AS (
    SELECT city, min(country) AS country FROM locations
    GROUP BY 1 HAVING count(DISTINCT country) = 1
)
SELECT fields.*, country, coalesce(name || ',' || country, name) AS city
FROM fields LEFT JOIN countries ON shape = 'legacy' AND countries.city = name
