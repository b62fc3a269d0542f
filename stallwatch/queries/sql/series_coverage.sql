SELECT commodity_id, market_id, count(*) AS records, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT (year, month)) AS months_covered, nullif(max(next_date - date), 0)::INT AS longest_gap_days,
       count(*) - count(DISTINCT date) AS same_day_extras, count(DISTINCT unit) AS units,
       count(*) FILTER (line_no IN (SELECT line_no FROM etl_ml_ready)) AS ml_rows
FROM price_history GROUP BY commodity_id, market_id
