WITH kept AS (
    SELECT typed.*, if(isfinite(typed.price), typed.price, NULL) AS finite_price
    FROM parse_raw_prices typed JOIN present_text sent USING (line_no)
    WHERE (typed.date IS NOT NULL OR sent.date IS NULL) AND typed.commodity_id IS NOT NULL
      AND typed.market_id IS NOT NULL
      AND lower(typed.pricetype) = 'retail' AND lower(typed.category) IS DISTINCT FROM 'non-food'
), derived AS (
    SELECT line_no, date, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
           admin1, admin2, market, market_id, latitude, longitude, category, commodity, commodity_id, unit, price,
           lag(price) OVER series AS previous_price,
           price - previous_price AS price_change,
           CASE WHEN previous_price <> 0 THEN price_change / previous_price
                WHEN price_change <> 0 THEN sign(price_change) * 'inf'::DOUBLE END AS price_pct_change,
           if(count(finite_price) OVER three = 3, avg(finite_price) OVER three, NULL) AS price_3_month_avg,
           if(count(finite_price) OVER six = 6, avg(finite_price) OVER six, NULL) AS price_6_month_avg,
           lead(price) OVER series AS next_month_price
    FROM kept
    WINDOW series AS (PARTITION BY commodity_id, market_id ORDER BY date NULLS LAST, line_no),
           three AS (series ROWS 2 PRECEDING),
           six AS (series ROWS 5 PRECEDING)
)
SELECT * FROM derived WHERE COLUMNS('^price_|_price$') IS NOT NULL
