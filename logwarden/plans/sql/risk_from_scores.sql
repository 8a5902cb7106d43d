-- Percentile, risk and severity from the summed deviations.
-- uses: deviation_risk
SELECT event_id, raw_score, percentile, ml_score, risk_score, severity, is_anomaly
FROM deviation_risk
