SELECT metric_date, market_segment, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS portfolio_revpar_eur FROM gold GROUP BY metric_date, market_segment
