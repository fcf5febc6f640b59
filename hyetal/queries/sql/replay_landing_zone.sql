SELECT city, record_ts, rainfall_mm, file_name
FROM {{loadable_files}} ANTI JOIN rainfall USING (city, record_ts)
