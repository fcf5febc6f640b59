SELECT CASE
           WHEN document IS NULL THEN '(corrupt)'
           ELSE coalesce(array_to_string(list_sort(list_distinct(json_keys(document))), ','), '')
       END AS field_names,
       contains(content, chr(10)) AS multi_line,
       count(*) AS files,
       min(modified_at) AS first_seen,
       max(modified_at) AS last_seen
FROM {{json_files}}
GROUP BY 1, 2
