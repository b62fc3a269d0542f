SELECT * FROM etl_ml_ready
