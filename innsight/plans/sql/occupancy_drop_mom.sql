WITH monthly AS (
  SELECT hotel_id, CAST(date_trunc('month', metric_date) AS DATE) AS month, CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct
  FROM gold GROUP BY 1, 2
),
paired AS (
  SELECT hotel_id, month, portfolio_occupancy_pct AS occupancy_pct,
         lag(month) OVER (PARTITION BY hotel_id ORDER BY month) AS prev_month,
         lag(portfolio_occupancy_pct) OVER (PARTITION BY hotel_id ORDER BY month) AS prev_occupancy_pct
  FROM monthly
)
SELECT hotel_id, month, prev_occupancy_pct, occupancy_pct,
       (prev_occupancy_pct - occupancy_pct) / prev_occupancy_pct AS drop_ratio
FROM paired
WHERE prev_month = CAST(month - INTERVAL 1 MONTH AS DATE) AND prev_occupancy_pct IS NOT NULL
  AND occupancy_pct IS NOT NULL AND prev_occupancy_pct > 0
  AND (prev_occupancy_pct - occupancy_pct) / prev_occupancy_pct > 0.10
