-- Each account's activity in 24-hour windows that start every six hours.
-- uses: ingest_access_log, account_habits
SELECT user_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events,
       events * any_value(pct_export) AS expected_exports
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18]))
                AS window_start
      FROM ingest_access_log WHERE timestamp IS NOT NULL)
JOIN account_habits USING (user_id)
GROUP BY user_id, window_start
