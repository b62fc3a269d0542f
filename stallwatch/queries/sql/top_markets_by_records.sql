SELECT (row_number() OVER (ORDER BY count(*) DESC, market))::INT AS rank, market, count(*) AS records
FROM etl_ml_ready WHERE market IS NOT NULL GROUP BY market QUALIFY rank <= 10
