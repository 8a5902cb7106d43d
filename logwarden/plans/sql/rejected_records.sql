-- Every refused file, message and record.
-- uses: check_file_columns, upload_values, feed_elements
SELECT 'csv_' || kind AS origin, file_id AS origin_id, 0 AS record_no, 'missing_columns' AS reason
FROM check_file_columns WHERE NOT accepted AND kind IN ('log', 'profiles')
UNION ALL
SELECT 'csv_' || kind, file_id, record_no, reason FROM upload_values WHERE reason IS NOT NULL
UNION ALL
SELECT 'api', message_id, record_no, reason FROM feed_elements WHERE reason IS NOT NULL
