WITH quartiles AS (
    SELECT *, quantile_cont(price, 0.25) OVER peers AS p25, quantile_cont(price, 0.75) OVER peers AS p75
    FROM etl_ml_ready WINDOW peers AS (PARTITION BY commodity_id, unit, year)
)
SELECT line_no, date, commodity_id, market_id, unit, price, p75 + 1.5 * (p75 - p25) AS upper_fence
FROM quartiles WHERE price - upper_fence > 1e-6
