-- Granted systems against used ones.
-- uses: ingest_access_log, ingest_user_profiles
WITH mentions AS (
    SELECT user_id, resource, 1 AS is_access, status, timestamp FROM ingest_access_log
    UNION ALL
    SELECT user_id, unnest(systems_access), 0, NULL, NULL FROM ingest_user_profiles
), pairs AS (
    SELECT user_id, resource, count(*) FILTER (is_access = 1) AS events,
           count(*) FILTER (status = 'success') AS successes,
           max(timestamp) FILTER (status = 'success') AS last_success
    FROM mentions WHERE user_id IS NOT NULL AND resource IS NOT NULL GROUP BY ALL
)
SELECT user_id, resource, department, privilege_level, events, successes, last_success,
       CASE WHEN systems_access IS NULL THEN 'grants_unknown'
            WHEN list_contains(systems_access, resource) THEN if(successes > 0, 'used', 'unused')
            ELSE if(successes > 0, 'ungranted_access', 'ungranted_attempt') END AS finding
FROM pairs LEFT JOIN ingest_user_profiles USING (user_id)
