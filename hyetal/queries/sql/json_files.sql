-- Landing files, with `document` set where the content is a JSON object.
SELECT *,
       CASE
           WHEN json_valid(content) AND ltrim(content, e' \t\r\n') LIKE '{%' THEN content
       END AS document
FROM landing_files
