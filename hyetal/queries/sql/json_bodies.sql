-- Responses, with `document` set where the body is a JSON object.
SELECT *, CASE WHEN json_valid(body) AND ltrim(body, e' \t\r\n') LIKE '{%' THEN body END AS document
FROM weather_responses
