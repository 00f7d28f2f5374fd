SELECT destination, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct FROM gold GROUP BY destination
