WITH cancelled AS (
  SELECT hotel_id, check_in, count(DISTINCT reservation_id) AS n
  FROM reservations WHERE status = 'CANCELLED' GROUP BY hotel_id, check_in
)
SELECT g.hotel_id, g.metric_date, g.cancellations AS reported_cancellations,
       CAST(coalesce(c.n, 0) AS BIGINT) AS booked_cancellations,
       g.cancellations - CAST(coalesce(c.n, 0) AS BIGINT) AS difference
FROM gold g
LEFT JOIN cancelled c ON c.hotel_id = g.hotel_id AND c.check_in = strftime(g.metric_date, '%Y-%m-%d')
