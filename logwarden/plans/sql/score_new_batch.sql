-- Risk and severity of every uploaded event, given the forest's output in the tables
-- anomaly_scores and batch_anomaly_scores(file_id, record_no, anomaly_score).
-- uses: batch_boosts
WITH scores AS (
    SELECT b.*, anomaly_score FROM batch_boosts b JOIN batch_anomaly_scores USING (file_id, record_no)
), ranked_events AS (
{placed_events}
)
SELECT file_id, record_no, timestamp, user_id, resource, total_events, offhours_deviation,
       export_deviation, failure_deviation, sensitivity_above_base, is_first_time_resource, boost,
       is_routine, anomaly_score, percentile, risk_score, severity
FROM (
{rated_events}
)
