SELECT file_id, min(line_no.record_no) AS record_no, typed.* EXCLUDE line_no,
       list_contains(names, 'pricetype') AS retail_checked, list_contains(names, 'category') AS food_checked
FROM parse_raw_prices(record_lines) typed JOIN file_headers ON file_id = line_no.file_id
WHERE status <> 'repeated_column' AND date IS NOT NULL AND price > 0
  AND (lower(pricetype) = 'retail' OR NOT retail_checked) AND lower(category) IS DISTINCT FROM 'non-food'
GROUP BY ALL
