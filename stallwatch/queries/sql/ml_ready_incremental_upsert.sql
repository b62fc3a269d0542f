SELECT *, line_no NOT IN (SELECT line_no FROM etl_ml_ready(early_lines)) AS is_new FROM etl_ml_ready
