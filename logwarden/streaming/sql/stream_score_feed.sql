-- Risk and severity of every feed event.
-- uses: feed_risk
SELECT message_id, record_no, timestamp, user_id, boost, is_routine, anomaly_score, percentile,
       risk_score, severity
FROM feed_risk
