-- The prompt of every flagged event.
-- uses: alert_texts
SELECT event_id, user_id, risk_score, severity, llm_prompt FROM alert_texts
