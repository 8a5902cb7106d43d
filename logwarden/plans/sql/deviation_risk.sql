-- The log, scored by its summed deviations.
-- uses: log_boosts
WITH scores AS (
    SELECT *, ((offhours_deviation + export_deviation + failure_deviation + sensitivity_above_base)
                  * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4 AS raw_score
    FROM log_boosts
), ranked_events AS (
    SELECT *, (rank() OVER (ORDER BY raw_score) + (count(*) OVER (PARTITION BY raw_score) - 1) / 2)
              / count(*) OVER () AS percentile
    FROM scores
)
{rated_events}
