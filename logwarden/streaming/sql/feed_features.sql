-- Feed events with their features against the frozen log.
-- uses: ingest_api_feed, account_habits
WITH marked_events AS (
    SELECT e.*, if(list_contains(resource_set, resource), 0, 1) AS is_first_time_resource
    FROM ingest_api_feed e LEFT JOIN account_habits USING (user_id)
)
{featured_events}
