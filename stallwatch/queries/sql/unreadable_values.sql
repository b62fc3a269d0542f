WITH typed AS (SELECT line_no, COLUMNS(* EXCLUDE line_no)::VARCHAR FROM parse_raw_prices)
SELECT field, value, count(*) AS lines, min(line_no) AS first_line_no
FROM (UNPIVOT (SELECT * FROM present_text) ON COLUMNS(* EXCLUDE line_no) INTO NAME field VALUE value)
ANTI JOIN (UNPIVOT typed ON COLUMNS(* EXCLUDE line_no) INTO NAME field VALUE readable) USING (line_no, field)
GROUP BY field, value
