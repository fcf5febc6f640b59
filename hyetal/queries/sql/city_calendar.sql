-- Every city with every day of the default range.
SELECT city, DATE '2025-07-01' + unnest(range(31))::INT AS day
FROM (SELECT DISTINCT city FROM rainfall)
