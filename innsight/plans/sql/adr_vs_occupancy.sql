SELECT hotel_id, market_segment, avg(adr_eur) AS avg_adr_eur, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct, sum(daily_revenue_eur) AS total_revenue_eur FROM gold GROUP BY hotel_id, market_segment
