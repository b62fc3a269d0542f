SELECT feature, value, count(*) AS test_rows, min(date) AS first_date
FROM categorical_values ANTI JOIN category_vocabulary USING (feature, value) GROUP BY feature, value
