SELECT channel, count(*) AS bookings, sum(total_revenue_eur) AS revenue_eur, sum(total_revenue_eur) / NULLIF(sum(sum(total_revenue_eur)) OVER (), 0) AS revenue_share, coalesce(channel IN ('DIRECT', 'BOOKING', 'EXPEDIA', 'HOTELBEDS', 'TUI', 'TRAVEL_AGENT'), false) AS known FROM silver_reservations GROUP BY channel
