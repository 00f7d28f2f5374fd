SELECT * FROM silver_hotels
