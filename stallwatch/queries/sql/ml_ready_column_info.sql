WITH counts AS (SELECT count(COLUMNS(* EXCLUDE line_no)) FROM etl_ml_ready),
     kinds AS (SELECT typeof(min(COLUMNS(* EXCLUDE line_no))) FROM etl_ml_ready)
SELECT column_name,
       list_position(['date', 'year', 'month', 'quarter', 'admin1', 'admin2', 'market', 'market_id', 'latitude',
                      'longitude', 'category', 'commodity', 'commodity_id', 'unit', 'price', 'previous_price',
                      'price_change', 'price_pct_change', 'price_3_month_avg', 'price_6_month_avg',
                      'next_month_price'], column_name)::INT AS position,
       replace(replace(lower(kind), 'integer', 'int'), 'varchar', 'string') AS data_type,
       non_null, (SELECT count(*) FROM etl_ml_ready) - non_null AS nulls
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE non_null)
JOIN (UNPIVOT kinds ON COLUMNS(*) INTO NAME column_name VALUE kind) USING (column_name)
