SELECT file_name, shape, city, record_ts, rainfall_mm FROM {{parsed_files}}
