-- Accounts and mean habits of each privilege level.
-- uses: user_baselines
SELECT privilege_level, count(*) AS users,
       count(*) FILTER (total_events > 0) AS active_users,
       count(*) FILTER (stale_account = 1) AS stale_users,
       avg(pct_offhours) AS pct_offhours, avg(pct_weekend) AS pct_weekend,
       avg(pct_export) AS pct_export, avg(mean_sensitivity) AS mean_sensitivity
FROM user_baselines
WHERE privilege_level IS NOT NULL
GROUP BY ALL
