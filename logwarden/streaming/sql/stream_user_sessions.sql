-- Each account's sessions.
-- uses: ingest_access_log
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER timeline + INTERVAL 30 MINUTE AS opens
    FROM ingest_access_log
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY timestamp)
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp) session_no
      FROM marked)
GROUP BY user_id, session_no
