-- Feed events against the role held then and now.
-- uses: ingest_api_feed, ingest_user_profiles, upsert_profiles
SELECT message_id, record_no, e.user_id, timestamp,
       if(u.update_id IS NULL, p.privilege_level, u.privilege_level) AS privilege_then,
       n.privilege_level AS privilege_now,
       if(privilege_then = 'user' AND sensitivity_score >= 3 OR action = 'admin_operation'
          AND coalesce(privilege_then, '') NOT IN ('admin', 'power-user'), 1, 0) AS violation_then,
       if(privilege_now = 'user' AND sensitivity_score >= 3 OR action = 'admin_operation'
          AND coalesce(privilege_now, '') NOT IN ('admin', 'power-user'), 1, 0) AS violation_now
FROM ingest_api_feed e
LEFT JOIN ingest_user_profiles p ON p.user_id = e.user_id
LEFT JOIN upsert_profiles n ON n.user_id = e.user_id
LEFT JOIN profile_updates u ON u.user_id = e.user_id AND u.changed_at <= e.timestamp
WHERE e.user_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id, record_no
                           ORDER BY u.changed_at DESC, u.update_id DESC) = 1
