-- Each account's habits over its whole history. Adding and subtracting 2^52 rounds a double half
-- to even.
-- uses: ingest_access_log
WITH favourites AS (
    SELECT user_id, resource AS favourite FROM ingest_access_log
    WHERE resource IS NOT NULL
    GROUP BY user_id, resource
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, resource) = 1
)
SELECT user_id,
       count(timestamp) AS total_events,
       count(DISTINCT resource) AS n_unique_resources,
       sum(is_offhours) / count(*) AS pct_offhours,
       sum(is_weekend) / count(*) AS pct_weekend,
       sum(is_export) / count(*) AS pct_export,
       sum(is_failure) / count(*) AS pct_failure,
       sum(sensitivity_score) / count(*) AS mean_sensitivity,
       max(sensitivity_score) AS max_sensitivity,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) // 86400000000 + 1 AS active_days,
       (total_events / active_days * 100 + pow(2, 52) - pow(2, 52)) / 100 AS avg_daily_events,
       any_value(favourite) AS top_resource,
       list_sort(list_distinct(list(resource))) AS resource_set
FROM ingest_access_log LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
