-- The Kolmogorov-Smirnov distance of each feature between the log and the feed.
-- uses: event_features, stream_feed_features
WITH sides AS (
    SELECT 1 AS old, 0 AS new, * FROM event_features
    UNION ALL BY NAME
    SELECT 0 AS old, 1 AS new, * FROM stream_feed_features
), cells AS (
    UNPIVOT (
        SELECT old, new, COLUMNS([
            'sensitivity_score', 'time_risk_score', 'action_risk_score', 'is_offhours', 'is_export',
            'is_failure', 'offhours_deviation', 'export_deviation', 'failure_deviation',
            'sensitivity_above_base', 'is_first_time_resource', 'cross_dept_access',
            'priv_mismatch', 'admin_op_by_nonadmin', 'stale_account_active'])::DOUBLE
        FROM sides)
    ON COLUMNS(* EXCLUDE (old, new)) INTO NAME feature VALUE value
), gaps AS (
    SELECT *, abs(sum(old) OVER so_far / nullif(sum(old) OVER whole, 0)
                  - sum(new) OVER so_far / nullif(sum(new) OVER whole, 0)) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (old = 1) AS history_events,
       count(*) FILTER (new = 1) AS live_events, favg(value) FILTER (old = 1) AS history_mean,
       favg(value) FILTER (new = 1) AS live_mean, max(gap) AS distance
FROM gaps GROUP BY feature
