-- Each account's baseline at the end of each of its months.
-- uses: ingest_access_log
SELECT m.user_id, m.year_month,
       count(*) FILTER (e.year_month = m.year_month) AS month_events,
       count(*) AS total_events,
       count(DISTINCT resource) - count(DISTINCT resource) FILTER (e.year_month < m.year_month)
           AS new_resources,
       count(DISTINCT resource) AS n_unique_resources,
       avg(is_offhours) AS pct_offhours, avg(is_export) AS pct_export,
       avg(is_failure) AS pct_failure, avg(sensitivity_score) AS mean_sensitivity
FROM (SELECT DISTINCT user_id, year_month FROM ingest_access_log) m
JOIN ingest_access_log e ON e.user_id = m.user_id AND e.year_month <= m.year_month
GROUP BY m.user_id, m.year_month
