-- Uploaded events with their features against the frozen log.
-- uses: ingest_csv_logs, account_habits
WITH marked_events AS (
    SELECT e.*, if(list_contains(resource_set, resource) OR row_number() OVER (
               PARTITION BY e.user_id, resource ORDER BY timestamp NULLS LAST, file_id, record_no) > 1,
               0, 1) AS is_first_time_resource
    FROM ingest_csv_logs e LEFT JOIN account_habits USING (user_id)
)
{featured_events}
