-- Feed events whose deviations rank as CRITICAL or HIGH among those of the log.
-- uses: feed_boosts, deviation_risk
WITH scores AS (
    SELECT *, ((offhours_deviation + export_deviation + failure_deviation + sensitivity_above_base)
                  * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4 AS raw_score
    FROM feed_boosts
), frozen AS (
    SELECT raw_score AS known, count(*) AS n, sum(n) OVER (ORDER BY raw_score) AS up_to
    FROM deviation_risk GROUP BY raw_score
), ranked_events AS (
    SELECT *, if(known = raw_score, n, 0) AS equal,
           least((coalesce(up_to, 0) - equal + (equal + 1) / 2)
                 / (SELECT count(*) FROM access_log), 1) AS percentile
    FROM scores ASOF LEFT JOIN frozen ON raw_score >= known
    WHERE EXISTS (FROM access_log)
)
SELECT message_id, record_no, timestamp, user_id, resource, raw_score, percentile, risk_score,
       severity,
       if(severity = 'CRITICAL', 'BLOCK + IMMEDIATE INVESTIGATION + escalate to CISO',
          'INVESTIGATE within 4 hours + verify with manager') AS recommendation
FROM (
{rated_events}
)
WHERE risk_score >= 60
