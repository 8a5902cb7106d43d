-- The log as scored by the full detector, given a table anomaly_scores(event_id, anomaly_score)
-- with the forest's output.
-- uses: log_boosts
WITH ranked_events AS (
    SELECT *, (rank() OVER (ORDER BY anomaly_score)
               + (count(*) OVER (PARTITION BY anomaly_score) - 1) / 2) / count(*) OVER () percentile
    FROM log_boosts JOIN anomaly_scores USING (event_id)
)
{rated_events}
