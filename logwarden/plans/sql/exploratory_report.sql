-- The closing summary of the exploratory study.
-- uses: evaluate_detector, user_baselines
SELECT count(*) AS events_analysed,
       (SELECT count(*) FROM user_baselines) AS users_profiled,
       (SELECT count(*) FROM user_baselines WHERE stale_account = 1) AS stale_users,
       (SELECT avg(stale_account) FROM user_baselines) AS stale_share,
       count(*) FILTER (severity = 'CRITICAL') AS critical_events,
       count(*) FILTER (severity = 'HIGH') AS high_events,
       median(risk_score) AS median_risk,
       coalesce(avg(y_pred) FILTER (y_true_pseudo = 1), 0) AS recall_score,
       coalesce(avg(y_true_pseudo) FILTER (severity = 'CRITICAL'), 0) AS critical_precision
FROM evaluate_detector
