SELECT 'price_histogram' AS chart, bin::VARCHAR AS item, '' AS series, records::DOUBLE AS value FROM price_histogram
UNION ALL SELECT 'top_commodities_by_records', commodity, '', records FROM top_commodities_by_records
UNION ALL SELECT 'top_markets_by_records', market, '', records FROM top_markets_by_records
UNION ALL SELECT 'top_commodities_by_price', commodity, '', mean_price FROM top_commodities_by_price
UNION ALL SELECT 'price_trend_by_date', date::VARCHAR, '', mean_price FROM price_trend_by_date
UNION ALL SELECT 'price_trend_by_category', date::VARCHAR, category, mean_price FROM price_trend_by_category
UNION ALL SELECT 'category_price_summary', category, 'records', records FROM category_price_summary
UNION ALL SELECT 'category_price_summary', category, 'mean_price', mean_price FROM category_price_summary
UNION ALL SELECT 'price_correlation_matrix', column_a, column_b, correlation FROM price_correlation_matrix
