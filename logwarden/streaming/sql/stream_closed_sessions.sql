-- Each account's sessions, as closed, still open or made of late rows.
-- uses: watermarked_events
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id, is_late ORDER BY timestamp)
                  + INTERVAL 30 MINUTE AS opens
    FROM (SELECT *, (timestamp <= watermark_before) IS TRUE AS is_late FROM watermarked_events)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, is_late ORDER BY timestamp)
                  AS session_no
    FROM marked
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       CASE WHEN is_late THEN 'late'
            WHEN session_end + INTERVAL 30 MINUTE <= last_watermark THEN 'closed'
            ELSE 'open' END AS state,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events
FROM numbered
GROUP BY user_id, is_late, session_no, last_watermark
