SELECT 'silver_hotels' AS stage, 'hotel_id_not_null' AS rule, 'fail' AS action, CAST(count(*) FILTER (WHERE hotel_id IS NULL) AS BIGINT) AS violations FROM silver_hotels
UNION ALL SELECT 'silver_hotels', 'country_set', 'warn', count(*) FILTER (WHERE country IS NULL) FROM silver_hotels
UNION ALL SELECT 'silver_hotels', 'rooms_positive', 'warn', count(*) FILTER (WHERE NOT coalesce(rooms > 0, false)) FROM silver_hotels
UNION ALL SELECT 'silver_reservations', 'valid_dates', 'drop', count(*) FILTER (WHERE NOT coalesce(check_in <= check_out, false)) FROM reservations_parsed
UNION ALL SELECT 'silver_reservations', 'positive_revenue', 'drop', count(*) FILTER (WHERE NOT coalesce(total_revenue_eur >= 0, false)) FROM reservations_parsed
UNION ALL SELECT 'silver_reservations', 'known_channel', 'warn', count(*) FILTER (WHERE NOT coalesce(channel IN ('DIRECT', 'BOOKING', 'EXPEDIA', 'HOTELBEDS', 'TUI', 'TRAVEL_AGENT'), false)) FROM reservations_parsed
UNION ALL SELECT 'silver_daily_web_metrics', 'hotel_id_set', 'drop', count(*) FILTER (WHERE hotel_id IS NULL) FROM first_wins
UNION ALL SELECT 'silver_daily_web_metrics', 'metric_date_set', 'drop', count(*) FILTER (WHERE metric_date IS NULL) FROM first_wins
UNION ALL SELECT 'silver_daily_web_metrics', 'occupancy_range', 'warn', count(*) FILTER (WHERE NOT coalesce(occupancy_rate BETWEEN 0 AND 1, false)) FROM first_wins
UNION ALL SELECT 'gold_hotel_daily_kpis', 'revpar_non_neg', 'drop', count(*) FILTER (WHERE NOT coalesce(revpar_eur >= 0, false)) FROM gold_pre
UNION ALL SELECT 'gold_hotel_daily_kpis', 'occupancy_pct_range', 'drop', count(*) FILTER (WHERE NOT coalesce(occupancy_pct BETWEEN 0 AND 100, false)) FROM gold_pre
