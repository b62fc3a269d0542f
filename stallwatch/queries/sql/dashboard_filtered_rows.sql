SELECT * EXCLUDE (market_id, commodity_id, next_month_price)
FROM etl_ml_ready WHERE category = 'staple grains' AND year BETWEEN 2018 AND 2022
