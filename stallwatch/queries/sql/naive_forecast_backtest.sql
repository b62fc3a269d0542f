WITH errors AS (
    SELECT commodity_id, year, unnest(['price', 'price_3_month_avg', 'price_6_month_avg']) AS predictor,
           next_month_price - unnest([price, price_3_month_avg, price_6_month_avg]) AS miss
    FROM etl_ml_ready
)
SELECT commodity_id, year, predictor, count(*) AS records, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY commodity_id, year, predictor
