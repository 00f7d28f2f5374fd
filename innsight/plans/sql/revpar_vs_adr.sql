SELECT metric_date, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS portfolio_revpar_eur, avg(adr_eur) AS avg_adr_eur FROM gold GROUP BY metric_date
