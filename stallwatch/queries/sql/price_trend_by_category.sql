SELECT date, category, count(*) AS records, avg(price) AS mean_price
FROM etl_ml_ready WHERE category IS NOT NULL GROUP BY date, category
