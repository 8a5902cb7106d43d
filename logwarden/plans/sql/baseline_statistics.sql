-- How the four baseline measures are distributed over accounts.
-- uses: account_habits
SELECT measure, count(*) AS users, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM account_habits
UNPIVOT (value FOR measure IN (pct_offhours, pct_export, pct_failure, mean_sensitivity))
GROUP BY measure
