SELECT DATE '2025-05-01' AS month, avg(revpar_eur) AS avg_revpar_eur, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS portfolio_revpar_eur FROM gold WHERE metric_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
