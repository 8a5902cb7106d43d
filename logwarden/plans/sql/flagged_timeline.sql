-- Every flagged event.
-- uses: forest_risk
SELECT event_id, timestamp, username, department, action, resource, resource_sensitivity,
       time_classification, risk_score, severity
FROM forest_risk
WHERE risk_score >= 40
