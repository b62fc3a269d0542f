SELECT 'kpis' AS panel, unnest(['records', 'markets', 'commodities']) AS item,
       unnest([count(*), count(DISTINCT market), count(DISTINCT commodity)])::DOUBLE AS value
FROM etl_ml_ready
UNION ALL SELECT 'top_commodities', commodity, records FROM top_commodities_by_records
UNION ALL SELECT 'monthly_trend', last_day(date)::VARCHAR, avg(price) FROM etl_ml_ready GROUP BY 2
UNION ALL SELECT 'category_prices', category, mean_price FROM category_price_summary
