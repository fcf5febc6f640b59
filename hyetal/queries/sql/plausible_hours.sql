-- The hourly values that could be real.
SELECT * FROM {{hourly_first_reading}} WHERE rainfall_mm BETWEEN 0 AND 500
