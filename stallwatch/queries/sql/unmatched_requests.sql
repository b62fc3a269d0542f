SELECT DISTINCT request_id, commodity, market,
       'No historical data found for this commodity and market combination.' AS message
FROM prediction_requests ANTI JOIN etl_ml_ready USING (commodity, market)
