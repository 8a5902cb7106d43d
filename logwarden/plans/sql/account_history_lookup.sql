-- How often the account of each delivered event has used its system and its address.
-- uses: delivered_events, ingest_access_log
SELECT origin, origin_id, record_no, e.timestamp, e.user_id, e.resource, e.source_ip,
       count(h.event_id) AS account_events,
       count(*) FILTER (h.resource = e.resource) AS resource_events,
       count(*) FILTER (h.resource = e.resource AND h.is_export = 1) AS resource_exports,
       max(h.timestamp) FILTER (h.resource = e.resource) AS resource_last_seen,
       count(*) FILTER (h.source_ip = e.source_ip) AS address_events,
       count(*) FILTER (h.source_ip = e.source_ip AND h.is_failure = 1) AS address_failures,
       max(h.timestamp) FILTER (h.source_ip = e.source_ip) AS address_last_seen
FROM delivered_events e LEFT JOIN ingest_access_log h ON h.user_id = e.user_id
GROUP BY ALL
