SELECT * FROM (SELECT hotel_id, max(hotel_name) AS hotel_name, max(market_segment) AS market_segment, avg(nps_score) AS avg_nps_score, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct FROM gold GROUP BY hotel_id) WHERE avg_nps_score < 55 OR portfolio_occupancy_pct < 50
