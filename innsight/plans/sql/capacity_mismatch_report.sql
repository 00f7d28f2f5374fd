SELECT m.hotel_id, m.rooms_total AS reported_rooms, max(h.rooms) AS master_rooms, count(*) AS days, min(m.metric_date) AS first_date, max(m.metric_date) AS last_date FROM silver_metrics m JOIN silver_hotels h ON m.hotel_id = h.hotel_id WHERE m.rooms_total IS DISTINCT FROM h.rooms GROUP BY m.hotel_id, m.rooms_total
