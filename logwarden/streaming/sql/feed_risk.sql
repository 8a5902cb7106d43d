-- Feed events as scored by the full detector, given the forest's output in the tables
-- anomaly_scores and feed_anomaly_scores(message_id, record_no, anomaly_score).
-- uses: feed_boosts
WITH scores AS (
    SELECT * FROM feed_boosts JOIN feed_anomaly_scores USING (message_id, record_no)
), ranked_events AS (
{placed_events}
)
{rated_events}
