-- The baselines of a night, for whichever user_baselines and role_baselines it is applied to.
SELECT user_id, (SELECT count(*) FROM ingest_access_log) AS history_events, department,
       privilege_level, stale_account, total_events, n_unique_resources, pct_offhours, pct_export,
       pct_failure, mean_sensitivity, last_seen, role_pct_export
FROM user_baselines LEFT JOIN role_baselines USING (privilege_level)
