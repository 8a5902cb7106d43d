-- Events per day that arrived more than an hour behind.
-- uses: ingest_access_log
SELECT timestamp::DATE AS event_date, count(*) AS events,
       count(*) FILTER (behind > 3600000000) AS late_events,
       count(*) FILTER (behind > 3600000000 AND is_export = 1) AS late_exports,
       max(behind) // 1000000 AS max_lag_seconds
FROM (
    SELECT *, greatest(0, epoch_us(max(timestamp) OVER earlier) - epoch_us(timestamp)) AS behind
    FROM ingest_access_log
    WHERE timestamp IS NOT NULL
    WINDOW earlier AS (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
