SELECT sum(daily_revenue_eur) AS total_revenue_eur, avg(revpar_eur) AS avg_revpar_eur, avg(adr_eur) AS avg_adr_eur, avg(occupancy_pct) AS avg_occupancy_pct, CAST(sum(rooms_occupied) AS BIGINT) AS total_rooms_occupied, CAST(sum(rooms_total) AS BIGINT) AS total_rooms_available, CAST(sum(reservations_count) AS BIGINT) AS total_reservations, CAST(sum(cancellations) AS BIGINT) AS total_cancellations, avg(nps_score) AS avg_nps_score, sum(gop_proxy_eur) AS total_gop_proxy_eur, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct, sum(daily_revenue_eur) / NULLIF(sum(rooms_total), 0) AS portfolio_revpar_eur FROM gold
