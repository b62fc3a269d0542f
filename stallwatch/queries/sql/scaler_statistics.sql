SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM numeric_values JOIN time_split USING (line_no)
WHERE split = 'train' AND column_name NOT IN ('market_id', 'commodity_id')
GROUP BY column_name
