-- The narrative of every flagged event.
-- uses: alert_texts
SELECT event_id, risk_score, severity, recommendation, narrative FROM alert_texts
