WITH per_dest AS (
  SELECT destination, sum(daily_revenue_eur) AS total_revenue_eur,
         CAST(sum(rooms_occupied) AS DOUBLE) * 100 / NULLIF(sum(rooms_total), 0) AS portfolio_occupancy_pct
  FROM gold GROUP BY destination
)
SELECT p.destination, p.total_revenue_eur, p.portfolio_occupancy_pct, g.country_iso2, g.country_iso3,
       g.country_name, g.lat, g.lon
FROM per_dest p LEFT JOIN destinations_geo g ON g.destination = p.destination
