WITH dated AS (SELECT * FROM distinct_lines WHERE date IS NOT NULL AND price IS NOT NULL),
     positive AS (SELECT * FROM dated WHERE price > 0),
     retail AS (SELECT * FROM positive WHERE lower(pricetype) = 'retail'),
     food AS (SELECT * FROM retail WHERE lower(category) IS DISTINCT FROM 'non-food'),
     keyed AS (SELECT * FROM food WHERE commodity_id IS NOT NULL AND market_id IS NOT NULL),
     survivors AS (
         SELECT 1 AS passed, commodity_id, market_id FROM parse_raw_prices
         UNION ALL SELECT 2, commodity_id, market_id FROM distinct_lines
         UNION ALL SELECT 3, commodity_id, market_id FROM dated
         UNION ALL SELECT 4, commodity_id, market_id FROM positive
         UNION ALL SELECT 5, commodity_id, market_id FROM retail
         UNION ALL SELECT 6, commodity_id, market_id FROM food
         UNION ALL SELECT 7, commodity_id, market_id FROM keyed
         UNION ALL SELECT 8, commodity_id, market_id FROM etl_ml_ready
     ),
     stages(position, stage) AS (
         VALUES (1, 'raw'), (2, 'distinct'), (3, 'dated_and_priced'), (4, 'positive'),
                (5, 'retail'), (6, 'food'), (7, 'keyed'), (8, 'ml_ready')
     )
SELECT position, stage, count(passed) AS rows_left,
       coalesce(lag(count(passed)) OVER (ORDER BY position) - count(passed), 0) AS rows_dropped,
       count(DISTINCT (commodity_id, market_id))
           FILTER (commodity_id IS NOT NULL AND market_id IS NOT NULL) AS series_left
FROM stages LEFT JOIN survivors ON passed = position
GROUP BY position, stage
