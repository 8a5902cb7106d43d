-- Mean risk per month.
-- uses: forest_risk
SELECT year_month, count(*) AS events, avg(risk_score) AS avg_risk
FROM forest_risk
WHERE year_month IS NOT NULL
GROUP BY ALL
