WITH active_endpoints AS (
  SELECT DISTINCT hotel_id, endpoint_url FROM control_endpoints WHERE active
),
master AS (
  SELECT hotel_id, any_value(rooms) AS rooms, any_value(market_segment) AS market_segment,
         any_value(country) AS country
  FROM hotels GROUP BY hotel_id
)
SELECT e.hotel_id, e.endpoint_url, CAST(d.day AS DATE) AS request_date, m.rooms, m.market_segment, m.country
FROM active_endpoints e
JOIN master m ON m.hotel_id = e.hotel_id
CROSS JOIN generate_series(DATE '2025-06-17', DATE '2025-06-30', INTERVAL 1 DAY) AS d(day)
