SELECT a.column_name AS column_a, b.column_name AS column_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM numeric_values a JOIN numeric_values b USING (line_no)
WHERE a.column_name LIKE '%price%' AND b.column_name LIKE '%price%'
GROUP BY 1, 2
