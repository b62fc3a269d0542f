SELECT (10 + row_number() OVER (ORDER BY place, value = 'nan', value))::INT AS slot, feature, value,
       count(*) AS train_rows
FROM categorical_values WHERE split = 'train' GROUP BY place, feature, value
