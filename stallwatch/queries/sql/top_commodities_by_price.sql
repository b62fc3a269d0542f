SELECT (row_number() OVER (ORDER BY avg(price) DESC, commodity))::INT AS rank, commodity, avg(price) AS mean_price
FROM etl_ml_ready WHERE commodity IS NOT NULL GROUP BY commodity QUALIFY rank <= 10
