SELECT * EXCLUDE line_no FROM clean_retail_prices
