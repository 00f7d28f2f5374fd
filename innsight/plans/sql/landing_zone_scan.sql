SELECT
  json_extract_string(body, '$.hotel_id') AS hotel_id,
  json_extract_string(body, '$.metric_date') AS metric_date,
  TRY_CAST(json_extract(body, '$.rooms_total') AS BIGINT) AS rooms_total,
  TRY_CAST(json_extract(body, '$.rooms_occupied') AS BIGINT) AS rooms_occupied,
  TRY_CAST(json_extract(body, '$.occupancy_rate') AS DOUBLE) AS occupancy_rate,
  TRY_CAST(json_extract(body, '$.adr_eur') AS DOUBLE) AS adr_eur,
  TRY_CAST(json_extract(body, '$.daily_revenue_eur') AS DOUBLE) AS daily_revenue_eur,
  TRY_CAST(json_extract(body, '$.walkins') AS BIGINT) AS walkins,
  TRY_CAST(json_extract(body, '$.cancellations') AS BIGINT) AS cancellations,
  TRY_CAST(json_extract(body, '$.nps_responses') AS BIGINT) AS nps_responses,
  TRY_CAST(json_extract(body, '$.nps_score') AS DOUBLE) AS nps_score,
  json_extract_string(body, '$.source_endpoint') AS source_endpoint,
  json_extract_string(body, '$.ingested_at') AS ingested_at,
  TRY_CAST(json_extract(body, '$.spa_revenue_eur') AS DOUBLE) AS spa_revenue_eur,
  TRY_CAST(json_extract(body, '$.group_rooms') AS BIGINT) AS group_rooms,
  json_extract_string(body, '$.notes') AS notes
FROM landed_payloads
WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
