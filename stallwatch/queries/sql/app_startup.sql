SELECT count(*) AS records, count(DISTINCT market) AS markets, count(DISTINCT commodity) AS commodities,
       min(date) AS first_date, max(date) AS last_date, min(year) AS start_year, max(year) AS end_year,
       min(commodity) AS default_commodity, min(market) AS default_market,
       median(price) AS median_price, median(previous_price) AS median_previous_price,
       median(price_3_month_avg) AS median_3_month_avg, median(price_6_month_avg) AS median_6_month_avg
FROM etl_ml_ready
