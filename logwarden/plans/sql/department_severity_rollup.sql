-- Alert load by department and severity.
-- uses: score_events
SELECT 'detail' AS row_level, c.department, c.severity, count(event_id) AS events,
       count(DISTINCT user_id) AS users, avg(risk_score) AS avg_risk
FROM (SELECT DISTINCT department, unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW']) AS severity
      FROM score_events) c
LEFT JOIN score_events e
    ON e.department IS NOT DISTINCT FROM c.department AND e.severity = c.severity
GROUP BY c.department, c.severity
UNION ALL
SELECT 'subtotal', department, NULL, count(*), count(DISTINCT user_id), avg(risk_score)
FROM score_events GROUP BY department
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT user_id), avg(risk_score) FROM score_events
