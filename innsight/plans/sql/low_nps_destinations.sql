SELECT * FROM (SELECT destination, avg(nps_score) AS avg_nps_score FROM gold WHERE metric_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' GROUP BY destination) WHERE avg_nps_score < 60
