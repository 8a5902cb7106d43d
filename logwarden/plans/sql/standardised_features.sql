-- Each feature as a z-score.
-- uses: feature_values
SELECT *
FROM (SELECT event_id, feature,
             if(min(value) OVER w = max(value) OVER w, 0,
                (value - avg(value) OVER w) / stddev_pop(value) OVER w) AS z
      FROM feature_values
      WINDOW w AS (PARTITION BY feature))
PIVOT (first(z) FOR feature IN (
    'sensitivity_score', 'time_risk_score', 'action_risk_score', 'is_offhours', 'is_export',
    'is_failure', 'offhours_deviation', 'export_deviation', 'failure_deviation',
    'sensitivity_above_base', 'is_first_time_resource', 'cross_dept_access', 'priv_mismatch',
    'admin_op_by_nonadmin', 'stale_account_active'))
