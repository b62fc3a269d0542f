SELECT * EXCLUDE (line_no, market_id, commodity_id, next_month_price) FROM etl_ml_ready
