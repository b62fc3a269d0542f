SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       stddev_samp(value - least_value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM (SELECT *, min(value) OVER (PARTITION BY column_name) AS least_value FROM numeric_values)
GROUP BY column_name
