WITH sent AS (SELECT count(*) - count(COLUMNS(* EXCLUDE line_no)) FROM present_text),
     typed AS (SELECT count(*) - count(COLUMNS(* EXCLUDE line_no)) FROM parse_raw_prices),
     clean AS (SELECT count(*) - count(COLUMNS(* EXCLUDE line_no)) FROM clean_retail_prices)
SELECT *
FROM (UNPIVOT sent ON COLUMNS(*) INTO NAME field VALUE missing)
JOIN (UNPIVOT typed ON COLUMNS(*) INTO NAME field VALUE null_typed) USING (field)
JOIN (UNPIVOT clean ON COLUMNS(*) INTO NAME field VALUE null_clean) USING (field)
