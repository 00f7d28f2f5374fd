SELECT CAST(sum(cancellations) AS BIGINT) AS total_cancellations, avg(nps_score) AS avg_nps_score FROM gold
