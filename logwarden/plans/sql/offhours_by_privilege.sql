-- The quartiles of off-hours rates in each privilege level.
-- uses: user_baselines
SELECT privilege_level, count(*) AS users, min(pct_offhours) AS min_value,
       quantile_cont(pct_offhours, 0.25) AS q1, quantile_cont(pct_offhours, 0.5) AS median_value,
       quantile_cont(pct_offhours, 0.75) AS q3, max(pct_offhours) AS max_value
FROM user_baselines
WHERE privilege_level IS NOT NULL
GROUP BY ALL
