-- The three work lists, each numbered from its riskiest event.
-- uses: forest_decisions
SELECT work_list, event_id,
       row_number() OVER (PARTITION BY work_list
                          ORDER BY risk_score DESC, ml_score DESC, timestamp NULLS LAST, event_id)
           AS list_rank,
       timestamp, username, department, action, resource, resource_sensitivity,
       time_classification, ml_score, risk_score, severity, dlp_policy_rule
FROM (
    SELECT *, unnest(list_where(
        ['alerts', 'blocked', 'quarantined'],
        [risk_score >= 50 AND severity IN ('CRITICAL', 'HIGH'), dlp_action = 'BLOCK',
         dlp_action = 'QUARANTINE'])) AS work_list
    FROM forest_decisions
)
