SELECT (row_number() OVER (ORDER BY count(*) DESC, commodity))::INT AS rank, commodity, count(*) AS records
FROM etl_ml_ready WHERE commodity IS NOT NULL GROUP BY commodity QUALIFY rank <= 10
