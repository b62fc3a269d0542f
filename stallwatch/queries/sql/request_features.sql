SELECT DISTINCT request_id, year, month, quarter, admin1, admin2, market, latitude, longitude, category, commodity,
       unit,
       current_price AS price, previous_price, current_price - previous_price AS price_change,
       if(previous_price = 0, 0, (current_price - previous_price) / previous_price) AS price_pct_change,
       price_3_month_avg, price_6_month_avg
FROM prediction_requests JOIN latest_market_record USING (commodity, market)
WHERE isfinite(current_price) AND isfinite(previous_price) AND isfinite(price_3_month_avg)
  AND isfinite(price_6_month_avg)
