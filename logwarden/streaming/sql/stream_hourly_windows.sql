-- Each account's activity per clock hour.
-- uses: ingest_access_log
SELECT user_id, date_trunc('hour', timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events,
       max(sensitivity_score) AS max_sensitivity
FROM ingest_access_log
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, window_start
