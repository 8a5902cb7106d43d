-- uses: ingest_api_feed
SELECT sent.message_id, sent.record_no, sent.timestamp, user_id, sent.resource,
    sent.sensitivity_score, count(*) AS failures, min(failed.timestamp) AS first_failure,
    max(failed.timestamp) AS last_failure
FROM ingest_api_feed sent JOIN ingest_api_feed failed USING (user_id)
WHERE sent.is_export = 1 AND sent.status = 'success' AND failed.is_failure = 1
    AND sent.timestamp > failed.timestamp
    AND sent.timestamp <= failed.timestamp + INTERVAL 30 MINUTES
    AND sent.received_at BETWEEN failed.received_at - INTERVAL 24 HOURS
        AND failed.received_at + INTERVAL 24 HOURS
GROUP BY ALL
