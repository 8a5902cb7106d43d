-- Every extra field of every delivered event. Only the parsed value of json_value is defined.
-- uses: delivered_events, upload_values, feed_elements
WITH cells AS (
    SELECT 'csv_log' AS origin, file_id AS origin_id, record_no, unnest(map_keys(cell)) AS field,
           unnest(map_values(cell)) AS text_value, NULL::VARCHAR AS json_value
    FROM upload_values
    UNION ALL
    SELECT 'api', message_id, record_no, key, if(type = 'VARCHAR', value ->> '$', NULL),
           if(type IN ('VARCHAR', 'NULL'), NULL, value::VARCHAR)
    FROM feed_elements, json_each(element)
    WHERE reason IS NULL
), extras AS (
    FROM cells
    WHERE coalesce(text_value, json_value) IS NOT NULL AND field NOT IN (
        '', 'timestamp', 'user_id', 'username', 'action', 'resource', 'resource_sensitivity',
        'status', 'source_ip', 'time_classification')
)
SELECT origin, origin_id, record_no, field, timestamp, user_id, text_value, json_value
FROM delivered_events LEFT JOIN extras USING (origin, origin_id, record_no)
