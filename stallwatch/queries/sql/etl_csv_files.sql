SELECT line_no.*, * EXCLUDE line_no FROM etl_ml_ready(accepted_lines)
