WITH members AS (
    SELECT split AS subset, date FROM time_split
    UNION ALL SELECT if(is_validation, 'validation', 'fit'), date FROM time_split WHERE split = 'train'
)
SELECT subset, count(date) AS records, min(date) AS first_date, max(date) AS last_date,
       (SELECT 11 + count(*) FROM category_vocabulary)::INT AS encoded_columns
FROM (SELECT unnest(['train', 'test', 'fit', 'validation']) AS subset) LEFT JOIN members USING (subset)
GROUP BY subset
