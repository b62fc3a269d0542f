SELECT * FROM distinct_lines
WHERE date IS NOT NULL AND price > 0 AND lower(pricetype) = 'retail' AND lower(category) IS DISTINCT FROM 'non-food'
