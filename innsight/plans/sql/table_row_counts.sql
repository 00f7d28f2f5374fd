SELECT 'hotels' AS name, CAST(count(*) AS BIGINT) AS row_count FROM hotels
UNION ALL SELECT 'reservations', count(*) FROM reservations
UNION ALL SELECT 'control_endpoints', count(*) FROM control_endpoints
UNION ALL SELECT 'destinations_geo', count(*) FROM destinations_geo
UNION ALL SELECT 'landed_files', count(*) FROM landed_payloads
UNION ALL SELECT 'landed_hotel_partitions', count(DISTINCT regexp_extract(file_path, '^(hotel_id=[^/]*)/', 1)) FROM landed_payloads WHERE regexp_extract(file_path, '^(hotel_id=[^/]*)/', 1) <> ''
