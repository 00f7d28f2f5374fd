SELECT hotel_id, max(market_segment) AS market_segment, avg(nps_score) AS avg_nps_score FROM gold GROUP BY hotel_id ORDER BY avg_nps_score ASC NULLS LAST, hotel_id
