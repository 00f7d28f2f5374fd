WITH per_hotel AS (
  SELECT destination, hotel_id, hotel_name, sum(daily_revenue_eur) AS rev, sum(rooms_total) AS rooms
  FROM gold GROUP BY destination, hotel_id, hotel_name
),
indexed AS (
  SELECT hotel_id, hotel_name, destination,
         rev / NULLIF(rooms, 0) AS hotel_revpar_eur,
         sum(rev) OVER (PARTITION BY destination) / NULLIF(sum(rooms) OVER (PARTITION BY destination), 0) AS market_revpar_eur
  FROM per_hotel
)
SELECT *, hotel_revpar_eur * 100 / NULLIF(market_revpar_eur, 0) AS revpar_index FROM indexed
