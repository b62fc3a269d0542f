SELECT filter_id, last_day(date) AS month_end, count(*) AS records, avg(price) AS mean_price
FROM filter_rows GROUP BY 1, 2
