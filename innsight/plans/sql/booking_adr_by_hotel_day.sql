SELECT hotel_id, check_in AS metric_date, avg(adr_eur) AS avg_booking_adr_eur, sum(total_revenue_eur) AS booked_revenue_eur, CAST(count(DISTINCT reservation_id) AS BIGINT) AS reservations_count FROM silver_reservations GROUP BY hotel_id, check_in
