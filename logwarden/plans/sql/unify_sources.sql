-- Each distinct event with its number of rows in each source.
-- uses: ingest_access_log, ingest_csv_logs, ingest_api_feed
SELECT timestamp, user_id, username, action, resource, resource_sensitivity, status, source_ip,
       time_classification,
       count(event_id) AS log_rows, count(file_id) AS csv_rows, count(message_id) AS api_rows
FROM (FROM ingest_access_log
      UNION ALL BY NAME FROM ingest_csv_logs
      UNION ALL BY NAME FROM ingest_api_feed)
GROUP BY ALL
