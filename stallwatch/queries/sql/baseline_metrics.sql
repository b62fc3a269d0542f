SELECT count(*) AS test_rows, avg(abs(next_month_price - price)) AS mae,
       sqrt(avg((next_month_price - price) ** 2)) AS rmse,
       if(min(next_month_price) < max(next_month_price),
          1 - avg((next_month_price - price) ** 2) / var_pop(next_month_price), NULL) AS r2
FROM etl_ml_ready JOIN time_split USING (line_no) WHERE split = 'test'
