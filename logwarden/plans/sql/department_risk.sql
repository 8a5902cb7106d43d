-- Departments by mean risk.
-- uses: score_events
SELECT department, count(*) AS events, avg(risk_score::DECIMAL(4, 1)) AS avg_risk,
       row_number() OVER (ORDER BY avg_risk DESC, department)::INT AS risk_rank
FROM score_events
WHERE department IS NOT NULL
GROUP BY department
