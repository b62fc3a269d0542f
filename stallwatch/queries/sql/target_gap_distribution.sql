SELECT date_diff('month', date, next_date)::INT AS gap_months, count(*) AS records,
       count(*) / sum(count(*)) OVER () AS share, avg(abs(next_month_price - price)) AS baseline_mae
FROM price_history SEMI JOIN etl_ml_ready USING (line_no) GROUP BY 1
