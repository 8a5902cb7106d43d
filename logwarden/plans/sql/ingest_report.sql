-- The size, span and headline rates of the log.
-- uses: ingest_access_log
SELECT count(*) AS events, (SELECT count(*) FROM user_profiles) AS profile_rows,
       min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date,
       count(DISTINCT user_id) AS users, count(DISTINCT resource) AS resources,
       avg(is_failure) AS failure_rate, avg(is_offhours) AS offhours_rate,
       avg(is_export) AS export_rate
FROM ingest_access_log
