-- Every clean row that has a series, with its history.
WITH finite AS (
    SELECT * REPLACE (if(isfinite(price), price, NULL) AS price,
                      if(isfinite(latitude), latitude, NULL) AS latitude,
                      if(isfinite(longitude), longitude, NULL) AS longitude)
    FROM clean_retail_prices
    WHERE commodity_id IS NOT NULL AND market_id IS NOT NULL
), derived AS (
    SELECT line_no, date, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
           admin1, admin2, market, market_id, latitude, longitude, category, commodity, commodity_id, unit, price,
           lag(price) OVER series AS previous_price,
           price - previous_price AS price_change,
           price_change / previous_price AS price_pct_change,
           avg(price) OVER (series ROWS 2 PRECEDING) AS price_3_month_avg,
           avg(price) OVER (series ROWS 5 PRECEDING) AS price_6_month_avg,
           lead(price) OVER series AS next_month_price,
           row_number() OVER series AS position,
           lead(date) OVER series AS next_date
    FROM finite
    WINDOW series AS (PARTITION BY commodity_id, market_id ORDER BY date, line_no)
)
SELECT * REPLACE (if(isfinite(price_pct_change), price_pct_change, NULL) AS price_pct_change,
                  if(isfinite(price_3_month_avg), price_3_month_avg, NULL) AS price_3_month_avg,
                  if(isfinite(price_6_month_avg), price_6_month_avg, NULL) AS price_6_month_avg)
FROM derived
