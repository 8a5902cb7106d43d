-- How much is flagged and how high risk runs.
-- uses: score_events
SELECT count(*) AS events, count(*) FILTER (is_anomaly = 1) AS flagged_events,
       avg(is_anomaly) AS flagged_share, avg(risk_score) AS mean_risk,
       median(risk_score) AS median_risk, max(risk_score) AS max_risk
FROM score_events
