-- Events in fifty bins of risk.
-- uses: score_events
SELECT b::INT AS bin, (2 * b)::INT AS lower_edge, (2 * b + 2)::INT AS upper_edge,
       CASE WHEN b >= 40 THEN 'CRITICAL' WHEN b >= 30 THEN 'HIGH' WHEN b >= 20 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity,
       count(event_id) AS events, (SELECT count(*) FROM access_log) AS total_events
FROM range(50) bins(b)
LEFT JOIN score_events ON risk_score >= 2 * b AND (risk_score < 2 * b + 2 OR b = 49)
GROUP BY b
