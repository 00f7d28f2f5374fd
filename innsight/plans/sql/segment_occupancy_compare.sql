SELECT market_segment, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct FROM gold WHERE metric_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' AND market_segment IN ('All-Inclusive', 'Family Resort') GROUP BY market_segment
