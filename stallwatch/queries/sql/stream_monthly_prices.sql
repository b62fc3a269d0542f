SELECT commodity_id, last_day(date) AS month_end, count(*) AS records, avg(price) AS mean_price
FROM clean_retail_prices WHERE isfinite(price) AND commodity_id IS NOT NULL GROUP BY 1, 2
