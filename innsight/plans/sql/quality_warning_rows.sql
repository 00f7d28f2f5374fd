SELECT 'silver_hotels' AS stage, coalesce(hotel_id, '') AS record_key,
       list_filter(['country_set', 'rooms_positive'], lambda r: (r = 'country_set' AND country IS NULL) OR (r = 'rooms_positive' AND NOT coalesce(rooms > 0, false))) AS warned_rules
FROM silver_hotels WHERE country IS NULL OR NOT coalesce(rooms > 0, false)
UNION ALL
SELECT 'silver_reservations', reservation_id, ['known_channel']
FROM silver_reservations WHERE NOT coalesce(channel IN ('DIRECT', 'BOOKING', 'EXPEDIA', 'HOTELBEDS', 'TUI', 'TRAVEL_AGENT'), false)
UNION ALL
SELECT 'silver_daily_web_metrics', hotel_id || '|' || strftime(metric_date, '%Y-%m-%d'), ['occupancy_range']
FROM silver_metrics WHERE NOT coalesce(occupancy_rate BETWEEN 0 AND 1, false)
