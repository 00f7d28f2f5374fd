WITH moments(moment, until) AS (
  VALUES ('closed', TIMESTAMPTZ '2025-07-05 00:00:00+00'), ('now', TIMESTAMPTZ 'infinity')
),
images AS (
  SELECT moment, c.* FROM moments JOIN reservation_changes c ON c.commit_ts < until
  QUALIFY row_number() OVER (PARTITION BY moment, reservation_id ORDER BY change_seq DESC) = 1
),
bookings_then AS (
  SELECT moment, reservation_id, hotel_id, check_in, check_out, total_revenue_eur, status
  FROM moments CROSS JOIN reservations r
  WHERE NOT EXISTS (SELECT 1 FROM images i WHERE i.moment = moments.moment AND i.reservation_id = r.reservation_id)
  UNION ALL
  SELECT moment, reservation_id, hotel_id, check_in, check_out, total_revenue_eur, status
  FROM images WHERE op IN ('I', 'U')
),
live AS (
  SELECT moment, reservation_id, hotel_id, total_revenue_eur,
         CAST(try_strptime(check_in, '%Y-%m-%d') AS DATE) AS check_in,
         CAST(try_strptime(check_out, '%Y-%m-%d') AS DATE) AS check_out
  FROM bookings_then WHERE status <> 'CANCELLED'
  QUALIFY row_number() OVER (PARTITION BY moment, reservation_id ORDER BY status, hotel_id) = 1
),
clean AS (
  SELECT * FROM live WHERE check_in <= check_out AND total_revenue_eur >= 0
),
totals AS (
  SELECT moment, hotel_id, check_in AS metric_date, sum(total_revenue_eur) AS revenue, count(*) AS bookings
  FROM clean GROUP BY ALL
),
days AS (
  SELECT g.hotel_id, g.metric_date, g.daily_revenue_eur, m.landed_ts >= TIMESTAMPTZ '2025-07-05 00:00:00+00' AS added,
         coalesce(a.revenue, 0) AS revenue1, coalesce(b.revenue, 0) AS revenue2,
         coalesce(a.bookings, 0) AS bookings1, coalesce(b.bookings, 0) AS bookings2
  FROM gold g JOIN silver_metrics m USING (hotel_id, metric_date)
  LEFT JOIN totals a ON a.moment = 'closed' AND a.hotel_id = g.hotel_id AND a.metric_date = g.metric_date
  LEFT JOIN totals b ON b.moment = 'now' AND b.hotel_id = g.hotel_id AND b.metric_date = g.metric_date
)
SELECT hotel_id, metric_date, CASE WHEN added THEN 'added' ELSE 'changed' END AS change, daily_revenue_eur,
       CASE WHEN NOT added THEN revenue1 END AS booked_revenue_before_eur, revenue2 AS booked_revenue_after_eur,
       CASE WHEN NOT added THEN bookings1 END AS reservations_before, bookings2 AS reservations_after
FROM days WHERE added OR bookings1 <> bookings2 OR abs(revenue2 - revenue1) >= 0.005
