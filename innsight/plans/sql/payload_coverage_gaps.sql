WITH expected AS (
  SELECT h.hotel_id, CAST(d.day AS DATE) AS metric_date
  FROM silver_hotels h
  JOIN (SELECT DISTINCT hotel_id FROM control_endpoints WHERE active) e ON e.hotel_id = h.hotel_id
  CROSS JOIN generate_series(DATE '2025-03-03', DATE '2025-06-30', INTERVAL 1 DAY) AS d(day)
),
folders AS (
  SELECT DISTINCT regexp_extract(file_path, '(^|/)hotel_id=([^/]*)/', 2) AS hotel_id,
         CAST(try_strptime(regexp_extract(file_path, '(^|/)year=([^/]*)/', 2) || '-' ||
              regexp_extract(file_path, '(^|/)month=([^/]*)/', 2) || '-' ||
              regexp_extract(file_path, '(^|/)day=([^/]*)/', 2), '%Y-%m-%d') AS DATE) AS metric_date
  FROM landed_payloads
)
SELECT e.hotel_id, e.metric_date,
       CASE WHEN EXISTS (SELECT 1 FROM folders f WHERE f.hotel_id = e.hotel_id AND f.metric_date = e.metric_date)
            THEN 'unusable' ELSE 'no_file' END AS reason
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM silver_metrics m WHERE m.hotel_id = e.hotel_id AND m.metric_date = e.metric_date)
