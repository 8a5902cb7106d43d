-- Risk and severity for whichever ranked events it is applied to. Adding and subtracting 2^52
-- rounds a double half to even.
SELECT *,
       (100 * pow(percentile, 2.5) * 100 + pow(2, 52) - pow(2, 52)) / 100 AS ml_score,
       (least(100 * pow(percentile, 2.5) + boost, if(is_routine = 1, 45, 100)) * 10
           + pow(2, 52) - pow(2, 52)) / 10 AS risk_score,
       CASE WHEN risk_score >= 80 THEN 'CRITICAL' WHEN risk_score >= 60 THEN 'HIGH'
            WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       (risk_score >= 40)::INT AS is_anomaly
FROM ranked_events
