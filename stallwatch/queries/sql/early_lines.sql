-- The lines that the stored table holds before the update.
SELECT * FROM raw_prices WHERE received_at < TIMESTAMP '2025-07-01 00:00:00'
