-- The first of each set of equal typed lines.
SELECT min(line_no) AS line_no, * EXCLUDE line_no FROM parse_raw_prices GROUP BY ALL
