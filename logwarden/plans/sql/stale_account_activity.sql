-- What was done under each dormant account.
-- uses: ingest_user_profiles, ingest_access_log
SELECT user_id, department, privilege_level, days_inactive, is_active,
       count(event_id) AS events,
       count(*) FILTER (action = 'export_data') AS exports,
       count(*) FILTER (action = 'admin_operation') AS admin_operations,
       count(*) FILTER (timestamp::DATE > last_login) AS events_after_login,
       max(timestamp) AS last_seen
FROM ingest_user_profiles LEFT JOIN ingest_access_log USING (user_id)
WHERE stale_account = 1
GROUP BY ALL
