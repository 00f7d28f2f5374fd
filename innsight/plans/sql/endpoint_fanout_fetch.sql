WITH active_endpoints AS (
  SELECT DISTINCT hotel_id, endpoint_url FROM control_endpoints WHERE active
),
plan AS (
  SELECT e.hotel_id, e.endpoint_url, CAST(d.day AS DATE) AS request_date
  FROM active_endpoints e
  JOIN (SELECT DISTINCT hotel_id FROM hotels) m ON m.hotel_id = e.hotel_id
  CROSS JOIN generate_series(DATE '2025-06-17', DATE '2025-06-30', INTERVAL 1 DAY) AS d(day)
),
answers AS (
  SELECT DISTINCT endpoint_url, request_date, attempt, http_status, body
  FROM api_responses WHERE attempt BETWEEN 1 AND 3
),
ends AS (
  SELECT p.hotel_id, p.endpoint_url, p.request_date,
         min(a.attempt) FILTER (WHERE NOT (a.http_status = 429 OR a.http_status BETWEEN 500 AND 599)) AS end_attempt
  FROM plan p
  LEFT JOIN answers a ON a.endpoint_url = p.endpoint_url AND a.request_date = strftime(p.request_date, '%Y-%m-%d')
  GROUP BY p.hotel_id, p.endpoint_url, p.request_date
)
SELECT e.hotel_id, e.endpoint_url, e.request_date,
       CASE WHEN a.http_status = 200 THEN 'ok' ELSE 'error' END AS outcome,
       CAST(CASE WHEN e.end_attempt IS NOT NULL THEN a.http_status ELSE l.http_status END AS BIGINT) AS http_status,
       CAST(coalesce(e.end_attempt, 3) AS BIGINT) AS attempts,
       CASE WHEN a.http_status = 200 THEN a.body END AS body
FROM ends e
LEFT JOIN answers a ON a.endpoint_url = e.endpoint_url
  AND a.request_date = strftime(e.request_date, '%Y-%m-%d') AND a.attempt = e.end_attempt
LEFT JOIN answers l ON l.endpoint_url = e.endpoint_url
  AND l.request_date = strftime(e.request_date, '%Y-%m-%d') AND l.attempt = 3
