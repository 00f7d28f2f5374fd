SELECT CAST(row_number() OVER (ORDER BY total_revenue_eur DESC, hotel_id) AS BIGINT) AS rank, hotel_id, hotel_name, total_revenue_eur FROM (SELECT hotel_id, max(hotel_name) AS hotel_name, sum(daily_revenue_eur) AS total_revenue_eur FROM gold GROUP BY hotel_id) QUALIFY rank <= 15
