-- The fifteen features of every feed event.
-- uses: feed_features
SELECT message_id, record_no,
       timestamp, user_id, resource, department, privilege_level, total_events,
       pct_offhours, pct_export, pct_failure, mean_sensitivity,
       sensitivity_score, time_risk_score, action_risk_score, is_offhours, is_export, is_failure,
       offhours_deviation, export_deviation, failure_deviation, sensitivity_above_base,
       is_first_time_resource, cross_dept_access, priv_mismatch, admin_op_by_nonadmin,
       stale_account_active
FROM feed_features
