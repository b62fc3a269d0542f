SELECT category, count(*) AS records, avg(price) AS mean_price,
       (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS rank_by_records,
       (row_number() OVER (ORDER BY avg(price) DESC, category))::INT AS rank_by_price
FROM etl_ml_ready WHERE category IS NOT NULL GROUP BY category
