-- The decision on every feed event.
-- uses: feed_risk
WITH scored_events AS (SELECT * FROM feed_risk)
SELECT message_id, record_no, timestamp, user_id, is_export, risk_score, severity, dlp_policy_rule,
       dlp_action, dlp_justification, dlp_sla
FROM (
{decided_events}
)
