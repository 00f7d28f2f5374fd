WITH spread AS (
  SELECT hotel_id, unnest(generate_series(check_in, greatest(check_in, check_out - 1), INTERVAL 1 DAY))::DATE AS stay_date,
         CASE WHEN check_out > check_in THEN 1 ELSE 0 END AS room,
         total_revenue_eur / greatest(check_out - check_in, 1) AS revenue
  FROM silver_reservations
),
booked AS (
  SELECT hotel_id, stay_date, sum(room) AS rooms, sum(revenue) AS revenue FROM spread GROUP BY hotel_id, stay_date
)
SELECT coalesce(b.hotel_id, g.hotel_id) AS hotel_id, coalesce(b.stay_date, g.metric_date) AS stay_date,
       coalesce(b.rooms, 0) AS booked_rooms, coalesce(b.revenue, 0) AS booked_revenue_eur,
       g.rooms_occupied AS reported_rooms, g.daily_revenue_eur AS reported_revenue_eur
FROM booked b FULL JOIN gold g ON g.hotel_id = b.hotel_id AND g.metric_date = b.stay_date
