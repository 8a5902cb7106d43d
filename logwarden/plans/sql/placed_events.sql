-- The percentile among the log's anomaly_scores, for whichever new scores it is applied to.
SELECT *, if(known = anomaly_score, n, 0) AS equal,
       least((coalesce(up_to, 0) - equal + (equal + 1) / 2) / (SELECT count(*) FROM access_log), 1)
           AS percentile
FROM scores ASOF LEFT JOIN (
    SELECT anomaly_score AS known, count(*) AS n, sum(n) OVER (ORDER BY anomaly_score) AS up_to
    FROM anomaly_scores GROUP BY anomaly_score
) ON anomaly_score >= known
WHERE EXISTS (FROM access_log)
