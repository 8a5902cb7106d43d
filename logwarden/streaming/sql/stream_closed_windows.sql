-- Each account's activity per clock hour, as closed, still open or late.
-- uses: watermarked_events
SELECT user_id, date_trunc('hour', timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       CASE WHEN window_end <= watermark_before THEN 'late'
            WHEN window_end <= last_watermark THEN 'closed' ELSE 'open' END AS state,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events,
       max(sensitivity_score) AS max_sensitivity
FROM watermarked_events
GROUP BY ALL
