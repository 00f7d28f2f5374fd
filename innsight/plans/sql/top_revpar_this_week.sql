SELECT CAST(row_number() OVER (ORDER BY portfolio_revpar_eur DESC, hotel_id) AS BIGINT) AS rank, hotel_id, hotel_name, portfolio_revpar_eur FROM (SELECT hotel_id, max(hotel_name) AS hotel_name, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS portfolio_revpar_eur FROM gold WHERE metric_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-29' GROUP BY hotel_id) WHERE portfolio_revpar_eur IS NOT NULL QUALIFY rank <= 5
