-- The standardised events of the JSON feed.
-- uses: feed_elements
WITH raw_events AS (
    SELECT message_id, record_no, topic, received_at, moment AS timestamp,
           element ->> '$.user_id' AS user_id,
           element ->> '$.username' AS username,
           element ->> '$.action' AS action,
           element ->> '$.resource' AS resource,
           element ->> '$.resource_sensitivity' AS resource_sensitivity,
           element ->> '$.status' AS status,
           element ->> '$.source_ip' AS source_ip,
           element ->> '$.time_classification' AS time_classification
    FROM feed_elements
    WHERE reason IS NULL
)
{standard_events}
