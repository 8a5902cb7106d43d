-- The standardised events of the log uploads.
-- uses: upload_values
WITH raw_events AS (
    SELECT file_id, record_no, moment AS timestamp,
           cell['user_id'] AS user_id,
           cell['username'] AS username,
           cell['action'] AS action,
           cell['resource'] AS resource,
           cell['resource_sensitivity'] AS resource_sensitivity,
           cell['status'] AS status,
           cell['source_ip'] AS source_ip,
           cell['time_classification'] AS time_classification
    FROM upload_values
    WHERE kind = 'log' AND reason IS NULL
)
{standard_events}
