SELECT year, coalesce(category, 'All') AS category, coalesce(commodity, 'All') AS commodity,
       coalesce(market, 'All') AS market,
       count(*) AS records, count(DISTINCT r.market) AS markets, count(DISTINCT r.commodity) AS commodities,
       avg(price) AS mean_price, min(date) AS first_date, max(date) AS last_date
FROM etl_ml_ready r
GROUP BY year, CUBE (r.category, r.commodity, r.market)
HAVING (grouping(r.category) = 1 OR r.category <> 'All') AND (grouping(r.commodity) = 1 OR r.commodity <> 'All')
   AND (grouping(r.market) = 1 OR r.market <> 'All')
