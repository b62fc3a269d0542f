SELECT * EXCLUDE (position, next_date) FROM price_history WHERE COLUMNS('^price_|_price$') IS NOT NULL
