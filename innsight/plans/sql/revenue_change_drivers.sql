WITH months AS (
  SELECT hotel_id, market_segment,
         count(*) FILTER (metric_date < DATE '2025-06-01') AS d1,
         count(*) FILTER (metric_date >= DATE '2025-06-01') AS d2,
         coalesce(sum(rooms_occupied) FILTER (metric_date < DATE '2025-06-01'), 0)::DOUBLE AS n1,
         coalesce(sum(rooms_occupied) FILTER (metric_date >= DATE '2025-06-01'), 0)::DOUBLE AS n2,
         coalesce(sum(daily_revenue_eur) FILTER (metric_date < DATE '2025-06-01'), 0) AS r1,
         coalesce(sum(daily_revenue_eur) FILTER (metric_date >= DATE '2025-06-01'), 0) AS r2
  FROM gold WHERE metric_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
  GROUP BY hotel_id, market_segment
)
SELECT hotel_id, market_segment, r1 AS prev_revenue_eur, r2 AS revenue_eur,
       CASE WHEN d1 > 0 AND n1 > 0 THEN round((d2 - d1) * r1 / d1, 2) END AS days_effect_eur,
       CASE WHEN d1 > 0 AND n1 > 0 THEN round((n2 - n1 * d2 / d1) * r1 / n1, 2) END AS volume_effect_eur,
       CASE WHEN d1 > 0 AND n1 > 0 THEN round(r2 - n2 * r1 / n1, 2) END AS rate_effect_eur
FROM months
