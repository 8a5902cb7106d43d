-- uses: ingest_api_feed
SELECT message_id, record_no, timestamp, feed.user_id, feed.resource,
    coalesce(logged.uses, 0) - 1 + row_number() OVER (
        PARTITION BY feed.user_id, feed.resource ORDER BY message_id, record_no
    ) AS earlier_uses,
    (earlier_uses = 0)::INT AS is_first_time_resource
FROM ingest_api_feed feed
LEFT JOIN (SELECT user_id, resource, count(*) AS uses FROM access_log GROUP BY ALL) logged
    ON feed.user_id IS NOT DISTINCT FROM logged.user_id
    AND feed.resource IS NOT DISTINCT FROM logged.resource
