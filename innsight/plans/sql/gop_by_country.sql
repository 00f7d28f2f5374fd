SELECT country, sum(gop_proxy_eur) AS total_gop_proxy_eur FROM gold GROUP BY country
