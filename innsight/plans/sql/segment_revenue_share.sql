SELECT market_segment, sum(daily_revenue_eur) AS total_revenue_eur, sum(daily_revenue_eur) / NULLIF(sum(sum(daily_revenue_eur)) OVER (), 0) AS revenue_share FROM gold GROUP BY market_segment
