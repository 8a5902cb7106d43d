-- The queues of blocked and quarantined exports.
-- uses: deviation_decisions
SELECT event_id, dlp_action,
       row_number() OVER (PARTITION BY dlp_action
                          ORDER BY risk_score DESC, ml_score DESC, timestamp NULLS LAST, event_id)
           AS queue_rank,
       timestamp, username, department, resource, resource_sensitivity, risk_score, severity,
       dlp_policy_rule, dlp_justification
FROM deviation_decisions
WHERE dlp_action IN ('BLOCK', 'QUARANTINE')
