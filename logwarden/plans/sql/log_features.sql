-- The log with its features and all that they were derived from.
-- uses: ingest_access_log
WITH marked_events AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id, resource
                                  ORDER BY timestamp NULLS LAST, event_id) = 1)::INT
              AS is_first_time_resource
    FROM ingest_access_log
)
{featured_events}
