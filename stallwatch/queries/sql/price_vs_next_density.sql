WITH spanned AS (
    SELECT price, next_month_price, min(least(price, next_month_price)) OVER () AS least_price,
           max(greatest(price, next_month_price)) OVER () AS greatest_price
    FROM etl_ml_ready
), widened AS (
    SELECT *, if(least_price = greatest_price, 0.5, 0) AS margin, least_price - margin AS lo,
           greatest_price + margin AS hi
    FROM spanned
)
SELECT least(50, floor((price - lo) * 50 / (hi - lo)) + 1)::INT AS price_bin,
       least(50, floor((next_month_price - lo) * 50 / (hi - lo)) + 1)::INT AS next_bin,
       count(*) AS records, avg(price) AS mean_price, avg(next_month_price) AS mean_next_price
FROM widened GROUP BY 1, 2
