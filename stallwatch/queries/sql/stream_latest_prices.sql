SELECT commodity, market, line_no, date, unit, price
FROM parse_raw_prices
WHERE date IS NOT NULL AND price > 0 AND isfinite(price) AND commodity IS NOT NULL AND market IS NOT NULL
  AND lower(pricetype) = 'retail' AND lower(category) IS DISTINCT FROM 'non-food'
QUALIFY row_number() OVER (PARTITION BY commodity, market ORDER BY date DESC, line_no DESC) = 1
