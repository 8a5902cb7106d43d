-- Accounts ranked for attention within their department.
-- uses: forest_decisions
SELECT *, row_number() OVER (PARTITION BY department
                             ORDER BY max_risk DESC, critical_events DESC, user_id) department_rank
FROM (
    SELECT user_id, department, count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
           count(*) FILTER (is_anomaly = 1) AS flagged_events,
           count(*) FILTER (severity = 'CRITICAL') AS critical_events,
           count(*) FILTER (dlp_action = 'BLOCK') AS blocked_exports,
           max(risk_score) AS max_risk, avg(risk_score) AS avg_risk
    FROM forest_decisions
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
