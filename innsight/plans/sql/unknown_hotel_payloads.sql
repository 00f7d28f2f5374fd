SELECT hotel_id, count(*) AS hotel_days, sum(daily_revenue_eur) AS reported_revenue_eur, min(metric_date) AS first_date, max(metric_date) AS last_date FROM silver_metrics m WHERE NOT EXISTS (SELECT 1 FROM silver_hotels h WHERE h.hotel_id = m.hotel_id) GROUP BY hotel_id
