-- The earliest event of each account and resource.
SELECT event_id, user_id, resource, timestamp,
       count(*) OVER (PARTITION BY user_id, resource) AS accesses
FROM access_log
QUALIFY row_number() OVER (PARTITION BY user_id, resource
                           ORDER BY timestamp NULLS LAST, event_id) = 1
