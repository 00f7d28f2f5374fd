SELECT date_trunc('week', metric_date)::DATE AS week_start, stars,
       CASE WHEN sum(rooms_total) <> 0 THEN sum(daily_revenue_eur) / sum(rooms_total) END AS portfolio_revpar_eur
FROM gold GROUP BY ALL
