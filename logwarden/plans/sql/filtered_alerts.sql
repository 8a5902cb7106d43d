-- The alerts that pass the default filters.
-- uses: deviation_risk
SELECT event_id,
       row_number() OVER (ORDER BY risk_score DESC, ml_score DESC, timestamp NULLS LAST, event_id)
           AS alert_rank,
       timestamp, username, department, action, resource, resource_sensitivity,
       time_classification, risk_score, severity
FROM deviation_risk
WHERE risk_score >= 50 AND severity IN ('CRITICAL', 'HIGH')
