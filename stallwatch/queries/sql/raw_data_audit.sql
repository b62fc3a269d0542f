SELECT count(*) AS lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no, received_at) FROM raw_prices))
           AS repeated_raw,
       count(*) - (SELECT count(*) FROM distinct_lines) AS repeated_typed,
       count(*) - count(price) AS null_prices, count(*) - count(usdprice) AS null_usdprices,
       count(*) FILTER (price <= 0) AS non_positive_prices,
       count(DISTINCT market) AS markets, count(DISTINCT commodity) AS commodities,
       min(date) AS first_date, max(date) AS last_date
FROM parse_raw_prices
