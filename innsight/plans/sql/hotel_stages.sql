-- Bronze, silver and gold rows of the hotel model as common table expressions.
-- Inputs are the source tables: hotels, reservations, landed_payloads.
WITH payload AS (
  SELECT file_path, landed_ts, body
  FROM landed_payloads
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
),
bronze AS (
  SELECT
    json_extract_string(body, '$.hotel_id') AS hotel_id,
    CAST(try_strptime(json_extract_string(body, '$.metric_date'), '%Y-%m-%d') AS DATE) AS metric_date,
    TRY_CAST(json_extract(body, '$.rooms_total') AS BIGINT) AS rooms_total,
    TRY_CAST(json_extract(body, '$.rooms_occupied') AS BIGINT) AS rooms_occupied,
    TRY_CAST(json_extract(body, '$.occupancy_rate') AS DOUBLE) AS occupancy_rate,
    TRY_CAST(json_extract(body, '$.adr_eur') AS DOUBLE) AS adr_eur,
    TRY_CAST(json_extract(body, '$.daily_revenue_eur') AS DOUBLE) AS daily_revenue_eur,
    TRY_CAST(json_extract(body, '$.walkins') AS BIGINT) AS walkins,
    TRY_CAST(json_extract(body, '$.cancellations') AS BIGINT) AS cancellations,
    TRY_CAST(json_extract(body, '$.nps_responses') AS BIGINT) AS nps_responses,
    TRY_CAST(json_extract(body, '$.nps_score') AS DOUBLE) AS nps_score,
    landed_ts,
    file_path
  FROM payload
),
first_wins AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, metric_date ORDER BY landed_ts, file_path) AS rn
    FROM bronze) WHERE rn = 1
),
latest_wins AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, metric_date ORDER BY landed_ts DESC, file_path DESC) AS rn
    FROM bronze) WHERE rn = 1
),
silver_metrics AS (
  SELECT * FROM first_wins WHERE hotel_id IS NOT NULL AND metric_date IS NOT NULL
),
silver_metrics_latest AS (
  SELECT * FROM latest_wins WHERE hotel_id IS NOT NULL AND metric_date IS NOT NULL
),
silver_hotels AS (
  SELECT hotel_id, trim(any_value(hotel_name)) AS hotel_name, any_value(country) AS country,
         any_value(destination) AS destination, any_value(market_segment) AS market_segment,
         any_value(stars) AS stars, any_value(rooms) AS rooms, any_value(active) AS active
  FROM hotels GROUP BY hotel_id
),
reservations_live AS (
  SELECT * FROM reservations WHERE status IS NOT NULL AND status <> 'CANCELLED'
),
reservations_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY status, hotel_id) AS rn
    FROM reservations_live) WHERE rn = 1
),
reservations_parsed AS (
  SELECT reservation_id, hotel_id, booking_ts,
         CAST(try_strptime(check_in, '%Y-%m-%d') AS DATE) AS check_in,
         CAST(try_strptime(check_out, '%Y-%m-%d') AS DATE) AS check_out,
         guests, nights, channel, adr_eur, total_revenue_eur, status
  FROM reservations_one
),
silver_reservations AS (
  SELECT * FROM reservations_parsed
  WHERE coalesce(check_in <= check_out, false) AND coalesce(total_revenue_eur >= 0, false)
),
bookings AS (
  SELECT hotel_id, check_in AS metric_date, sum(total_revenue_eur) AS booked_revenue_eur,
         count(DISTINCT reservation_id) AS reservations_count
  FROM silver_reservations GROUP BY hotel_id, check_in
),
gold_pre AS (
  SELECT m.hotel_id, m.metric_date, h.hotel_name, h.country, h.destination, h.market_segment,
         h.stars, h.rooms AS rooms_total, m.rooms_occupied,
         m.occupancy_rate * 100 AS occupancy_pct, m.adr_eur, m.daily_revenue_eur,
         CAST(CAST(round(CAST(CAST(m.daily_revenue_eur / NULLIF(h.rooms, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)) AS DOUBLE) AS revpar_eur,
         m.walkins, m.cancellations, m.nps_responses, m.nps_score,
         coalesce(b.booked_revenue_eur, 0.0e0) AS booked_revenue_eur,
         CAST(coalesce(b.reservations_count, 0) AS BIGINT) AS reservations_count,
         CAST(CAST(round(CAST(CAST(m.daily_revenue_eur * CASE h.market_segment
              WHEN 'Beachfront Luxury' THEN 0.62e0 WHEN 'All-Inclusive' THEN 0.58e0
              WHEN 'Wellness' THEN 0.55e0 WHEN 'Family Resort' THEN 0.52e0
              WHEN 'Urban' THEN 0.46e0 ELSE 0.50e0 END AS VARCHAR) AS DECIMAL(38, 20)), 2)
              AS DECIMAL(18, 2)) AS DOUBLE) AS gop_proxy_eur
  FROM silver_metrics m
  LEFT JOIN silver_hotels h ON m.hotel_id = h.hotel_id
  LEFT JOIN bookings b ON m.hotel_id = b.hotel_id AND m.metric_date = b.metric_date
),
gold AS (
  SELECT * FROM gold_pre
  WHERE coalesce(revpar_eur >= 0, false) AND coalesce(occupancy_pct BETWEEN 0 AND 100, false)
)
