SELECT category, count(*) AS fact_rows, min(foodvalue) AS min_value, max(foodvalue) AS max_value,
       stddev_samp(foodvalue) AS std_value,
       quantile_cont(foodvalue, 0.25) AS p25, quantile_cont(foodvalue, 0.5) AS p50,
       quantile_cont(foodvalue, 0.75) AS p75, quantile_cont(foodvalue, 0.99) AS p99
FROM silver WHERE isfinite(foodvalue) GROUP BY category
