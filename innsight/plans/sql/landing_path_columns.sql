SELECT file_path, regexp_extract(file_path, '(^|/)hotel_id=([^/]*)/', 2) AS hotel_id, TRY_CAST(regexp_extract(file_path, '(^|/)year=([^/]*)/', 2) AS INTEGER) AS year, TRY_CAST(regexp_extract(file_path, '(^|/)month=([^/]*)/', 2) AS INTEGER) AS month, TRY_CAST(regexp_extract(file_path, '(^|/)day=([^/]*)/', 2) AS INTEGER) AS day, CAST(try_strptime(regexp_extract(file_path, '(^|/)year=([^/]*)/', 2) || '-' || regexp_extract(file_path, '(^|/)month=([^/]*)/', 2) || '-' || regexp_extract(file_path, '(^|/)day=([^/]*)/', 2), '%Y-%m-%d') AS DATE) AS path_date FROM landed_payloads
