SELECT (row_number() OVER (ORDER BY commodity_id, market_id, date, line_no))::INT AS position,
       line_no, commodity_id, market_id, date, market, commodity, COLUMNS('price')
FROM etl_ml_ready QUALIFY position <= 10
