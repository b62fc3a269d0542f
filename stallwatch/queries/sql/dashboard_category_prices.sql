SELECT filter_id, category, avg(price) AS mean_price,
       (row_number() OVER (PARTITION BY filter_id ORDER BY avg(price) DESC, category))::INT AS rank
FROM filter_rows WHERE category IS NOT NULL GROUP BY filter_id, category
