SELECT metric_date, sum(daily_revenue_eur) AS total_revenue_eur FROM gold GROUP BY metric_date
