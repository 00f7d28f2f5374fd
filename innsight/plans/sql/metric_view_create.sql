SELECT sum(daily_revenue_eur) AS total_revenue, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS occupancy_pct, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS revpar, avg(adr_eur) AS adr, avg(nps_score) AS nps FROM gold
