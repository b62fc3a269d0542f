WITH counts AS (SELECT count(COLUMNS(*)) FROM price_history)
SELECT column_name, position, data_type, present AS non_null, (SELECT count(*) FROM price_history) - present AS nulls
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE present) JOIN ml_ready_column_info USING (column_name)
