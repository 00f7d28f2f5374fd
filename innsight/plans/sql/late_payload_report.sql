SELECT hotel_id, metric_date, landed_ts, CAST(date_diff('day', metric_date, CAST(timezone('UTC', landed_ts) AS DATE)) AS INTEGER) AS days_late FROM silver_metrics WHERE date_diff('day', metric_date, CAST(timezone('UTC', landed_ts) AS DATE)) > 1
