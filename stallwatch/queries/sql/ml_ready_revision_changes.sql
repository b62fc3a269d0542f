WITH sides AS (
    SELECT side, line_no, price, price_6_month_avg, next_month_price,
           (date, admin1, admin2, market, market_id, category, commodity, commodity_id, unit,
            latitude IS NULL, longitude IS NULL) AS exact,
           [latitude, longitude, price, previous_price, price_change, price_pct_change,
            price_3_month_avg, price_6_month_avg, next_month_price] AS numbers
    FROM (SELECT 'old' AS side, * FROM etl_ml_ready UNION ALL SELECT 'new', * FROM etl_ml_ready(revised_lines))
), compared AS (
    SELECT line_no,
           CASE WHEN o.side IS NULL THEN 'inserted'
                WHEN n.side IS NULL THEN 'deleted'
                WHEN o.exact IS DISTINCT FROM n.exact
                  OR list_max([abs(o.numbers[i] - n.numbers[i]) FOR i IN generate_series(1, 9)]) > 1e-6
                      THEN 'updated' END AS change,
           o.price AS old_price, n.price AS new_price,
           o.price_6_month_avg AS old_price_6_month_avg, n.price_6_month_avg AS new_price_6_month_avg,
           o.next_month_price AS old_next_month_price, n.next_month_price AS new_next_month_price
    FROM (SELECT * FROM sides WHERE side = 'old') o FULL JOIN (SELECT * FROM sides WHERE side = 'new') n USING (line_no)
)
SELECT * FROM compared WHERE change IS NOT NULL
