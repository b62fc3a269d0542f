WITH ends AS (
    SELECT min(price) - if(min(price) = max(price), 0.5, 0) AS lo,
           max(price) + if(min(price) = max(price), 0.5, 0) AS hi
    FROM etl_ml_ready HAVING count(*) > 0
), filled AS (
    SELECT least(50, floor((price - lo) * 50 / (hi - lo)) + 1) AS bin, count(*) AS records
    FROM etl_ml_ready JOIN ends ON price BETWEEN lo AND hi GROUP BY 1
)
SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 50 AS lower_edge, lo + bin * (hi - lo) / 50 AS upper_edge,
       coalesce(records, 0) AS records
FROM (SELECT *, unnest(range(1, 51)) AS bin FROM ends) LEFT JOIN filled USING (bin)
