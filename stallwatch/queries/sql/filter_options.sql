WITH choices AS (
    SELECT DISTINCT unnest(['category', 'commodity', 'market', 'form_commodity', 'form_market', 'year']) AS list_name,
           unnest([category, commodity, market, commodity, market, year::VARCHAR]) AS value
    FROM etl_ml_ready
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY value))::INT AS position, value
FROM choices WHERE value IS NOT NULL
UNION ALL SELECT unnest(['category', 'commodity', 'market']), 0, 'All'
