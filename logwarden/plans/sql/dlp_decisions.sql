-- The decision on every event.
-- uses: deviation_decisions
SELECT event_id, severity, dlp_policy_rule, dlp_action, dlp_sla FROM deviation_decisions
