-- What a naive join would do to each account.
SELECT user_id,
       coalesce(logged, 0) AS log_rows,
       coalesce(listed, 0) AS profile_rows,
       coalesce(versions, 0) AS profile_versions,
       coalesce(logged * (listed - 1), 0) AS surplus_rows,
       CASE WHEN listed IS NULL THEN 'no_profile' WHEN versions > 1 THEN 'conflicting'
            WHEN listed > 1 THEN 'repeated' WHEN logged IS NULL THEN 'no_events'
            ELSE 'ok' END AS finding
FROM (SELECT user_id, count(*) AS logged FROM access_log GROUP BY ALL)
FULL JOIN (SELECT user_id, count(*) AS listed, count(DISTINCT p) AS versions
           FROM user_profiles p GROUP BY ALL) USING (user_id)
WHERE user_id IS NOT NULL
