-- How each feature is distributed.
-- uses: feature_values
SELECT feature, count(*) AS events, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value, avg((value > 0)::INT) AS nonzero_rate
FROM feature_values
GROUP BY feature
