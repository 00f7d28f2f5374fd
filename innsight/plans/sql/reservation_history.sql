WITH events AS (
  SELECT 0 AS seq, 'S' AS op, NULL::TIMESTAMPTZ AS commit_ts, * FROM (SELECT DISTINCT ON (reservation_id) * FROM reservations)
  UNION ALL
  SELECT DISTINCT ON (change_seq) change_seq, op, commit_ts, reservation_id, hotel_id, booking_ts, check_in, check_out,
         guests, nights, channel, adr_eur, total_revenue_eur, status
  FROM reservation_changes
),
periods AS (
  SELECT *, lead(commit_ts) OVER (PARTITION BY reservation_id ORDER BY seq) AS valid_to FROM events
)
SELECT reservation_id, row_number() OVER (PARTITION BY reservation_id ORDER BY seq) AS version, commit_ts AS valid_from,
       valid_to, hotel_id, booking_ts, check_in, check_out, guests, nights, channel, adr_eur, total_revenue_eur, status
FROM periods WHERE op <> 'D'
