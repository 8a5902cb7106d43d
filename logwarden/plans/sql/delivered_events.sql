-- The standardised events of the log uploads and of the feed.
-- uses: ingest_csv_logs, ingest_api_feed
SELECT 'csv_log' AS origin, * RENAME (file_id AS origin_id) FROM ingest_csv_logs
UNION ALL BY NAME
SELECT 'api' AS origin, * RENAME (message_id AS origin_id) FROM ingest_api_feed
