WITH named AS (
    SELECT unnest(['category', 'commodity', 'market']) AS field, unnest([category, commodity, market]) AS value,
           lower(pricetype) = 'retail' AND lower(category) IS DISTINCT FROM 'non-food' AS retail_food
    FROM parse_raw_prices
)
SELECT field, value, count(*) AS lines, count(*) FILTER (retail_food) AS retail_food_lines,
       (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value))::INT AS rank
FROM named WHERE value IS NOT NULL GROUP BY field, value
