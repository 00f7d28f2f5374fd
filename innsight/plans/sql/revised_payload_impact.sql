WITH files AS (
  SELECT hotel_id, metric_date, count(*) AS files FROM bronze GROUP BY hotel_id, metric_date
)
SELECT f.hotel_id, f.metric_date, f.daily_revenue_eur AS first_revenue_eur,
       l.daily_revenue_eur AS latest_revenue_eur, f.rooms_occupied AS first_rooms_occupied,
       l.rooms_occupied AS latest_rooms_occupied,
       l.daily_revenue_eur - f.daily_revenue_eur AS revenue_delta, n.files
FROM silver_metrics f
JOIN silver_metrics_latest l ON f.hotel_id = l.hotel_id AND f.metric_date = l.metric_date
JOIN files n ON n.hotel_id = f.hotel_id AND n.metric_date = f.metric_date
WHERE f.daily_revenue_eur IS DISTINCT FROM l.daily_revenue_eur
   OR f.rooms_occupied IS DISTINCT FROM l.rooms_occupied
   OR f.cancellations IS DISTINCT FROM l.cancellations
   OR f.nps_score IS DISTINCT FROM l.nps_score
