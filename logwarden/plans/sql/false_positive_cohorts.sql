-- False alarms in each kind of legitimate work.
-- uses: forest_risk, pseudo_labels
SELECT cohort, count(*) FILTER (belongs) AS events,
       count(*) FILTER (belongs AND y_true_pseudo = 0) AS negatives,
       count(*) FILTER (belongs AND is_anomaly = 1) AS flagged,
       count(*) FILTER (belongs AND is_anomaly = 1 AND y_true_pseudo = 0) AS false_positives,
       false_positives / nullif(negatives, 0) AS false_positive_rate
FROM (
    SELECT is_anomaly, y_true_pseudo,
           is_export = 1 AND month(timestamp + INTERVAL 3 DAY) <> month(timestamp) month_end_export,
           is_offhours = 1 AND pct_offhours >= 0.5 AS on_call,
           total_events IS NULL OR total_events < 5 AS thin_history,
           privilege_level = 'service-account' AS service_account,
           is_export = 1 AND is_routine = 1 AS routine_export,
           true AS all_events
    FROM forest_risk JOIN pseudo_labels USING (event_id)
)
UNPIVOT INCLUDE NULLS (belongs FOR cohort IN (
    month_end_export, on_call, thin_history, service_account, routine_export, all_events))
GROUP BY cohort
