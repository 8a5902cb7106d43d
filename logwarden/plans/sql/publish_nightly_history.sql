-- What readers are served while the second night is published, and afterwards.
-- uses: user_baselines, role_baselines, ingest_api_feed, upsert_profiles
WITH first_night AS (
{served_baselines}
), caught_up_log AS (
    FROM ingest_access_log UNION ALL BY NAME FROM ingest_api_feed
), second_night AS (
    WITH ingest_access_log AS (FROM caught_up_log), ingest_user_profiles AS (FROM upsert_profiles),
    account_habits AS (
{account_habits}
    ), user_baselines AS (
{user_baselines}
    ), role_baselines AS (
{role_baselines}
    )
{served_baselines}
)
SELECT unnest(['interrupted', 'earlier']) AS reading, user_id, 1 AS night_no, * EXCLUDE (user_id)
FROM first_night
UNION ALL
SELECT 'finished', user_id, 2, * EXCLUDE (user_id) FROM second_night
