-- Each account's activity in 24-hour windows every six hours, as closed, still open or late.
-- uses: watermarked_events, account_habits
SELECT user_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       CASE WHEN window_end <= watermark_before THEN 'late'
            WHEN window_end <= last_watermark THEN 'closed' ELSE 'open' END AS state,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events,
       count(*) * any_value(pct_export) AS expected_exports
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18]))
                AS window_start
      FROM watermarked_events)
JOIN account_habits USING (user_id)
GROUP BY ALL
