SELECT date, count(*) AS records, avg(price) AS mean_price FROM etl_ml_ready GROUP BY date
