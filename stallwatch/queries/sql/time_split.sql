WITH numbered AS (
    SELECT line_no, date, row_number() OVER (ORDER BY date, line_no) AS nth, count(*) OVER () * 4 // 5 AS train_rows
    FROM etl_ml_ready
)
SELECT line_no, date, if(nth <= train_rows, 'train', 'test') AS split,
       nth > train_rows * 4 // 5 AND nth <= train_rows AS is_validation
FROM numbered
