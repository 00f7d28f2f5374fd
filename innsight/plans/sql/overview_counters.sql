SELECT sum(daily_revenue_eur) AS total_revenue_eur, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS portfolio_revpar_eur, avg(adr_eur) AS avg_adr_eur, avg(nps_score) AS avg_nps_score, sum(gop_proxy_eur) AS total_gop_proxy_eur FROM gold
