SELECT metric_date, avg(adr_eur) AS avg_adr_eur FROM gold WHERE hotel_id = 'HT-1000000' GROUP BY metric_date
