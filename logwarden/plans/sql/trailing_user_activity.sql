-- Each event with its account's last 24 hours.
-- uses: ingest_access_log
SELECT event_id, user_id, timestamp, count(*) OVER recent AS events_24h,
       (sum(is_export) OVER recent)::BIGINT AS exports_24h,
       (sum(is_failure) OVER recent)::BIGINT AS failures_24h,
       (sum(is_offhours) OVER recent)::BIGINT AS offhours_24h
FROM ingest_access_log
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(timestamp)
                  RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
