-- The five riskiest events.
-- uses: forest_risk
SELECT row_number() OVER (
           ORDER BY risk_score DESC, ml_score DESC, timestamp NULLS LAST, event_id)::INT alert_rank,
       event_id, timestamp, username, department, action, resource, resource_sensitivity,
       time_classification, risk_score, severity
FROM forest_risk
QUALIFY alert_rank <= 5
