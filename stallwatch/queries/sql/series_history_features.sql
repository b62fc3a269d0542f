SELECT line_no, commodity_id, market_id, date, position,
       position = max(position) OVER (PARTITION BY commodity_id, market_id) AS is_last, COLUMNS('price')
FROM price_history
