-- One row for each number of each model-ready row, nulls included.
SELECT * FROM (SELECT line_no, COLUMNS('year|^month|quarter|_id$|itude$|price')::DOUBLE FROM etl_ml_ready)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
