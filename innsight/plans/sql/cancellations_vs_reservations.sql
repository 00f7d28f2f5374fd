SELECT metric_date, CAST(sum(cancellations) AS BIGINT) AS total_cancellations, CAST(sum(reservations_count) AS BIGINT) AS total_reservations FROM gold GROUP BY metric_date
