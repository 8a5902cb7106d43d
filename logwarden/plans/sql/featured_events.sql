-- The features of whichever events it is applied to; they bring is_first_time_resource. Adding and
-- subtracting 2^52 rounds a double half to even.
-- uses: account_habits, ingest_user_profiles, role_baselines
SELECT *,
       (is_offhours * (1 - coalesce(pct_offhours, 0.25)) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4
           AS offhours_deviation,
       (is_export * (1 - coalesce(pct_export, 0.15)) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4
           AS export_deviation,
       (is_failure * (1 - coalesce(pct_failure, 0.05)) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4
           AS failure_deviation,
       (greatest(0, sensitivity_score - coalesce(mean_sensitivity, 2)) * 1e4
           + pow(2, 52) - pow(2, 52)) / 1e4 AS sensitivity_above_base,
       if(department IN (SELECT department FROM dept_resources) AND NOT EXISTS (
              FROM dept_resources d WHERE d.department = m.department AND d.resource = m.resource),
          1, 0) AS cross_dept_access,
       if(privilege_level = 'user' AND sensitivity_score >= 3, 1, 0) AS priv_mismatch,
       if(action = 'admin_operation' AND coalesce(privilege_level, '') NOT IN ('admin', 'power-user'),
          1, 0) AS admin_op_by_nonadmin,
       coalesce(stale_account, 0) AS stale_account_active
FROM (
    SELECT e.*, p.department, p.job_title, p.privilege_level, p.days_inactive, p.stale_account,
           h.total_events,
           if(h.total_events >= 5, h.pct_offhours, role_pct_offhours) AS pct_offhours,
           if(h.total_events >= 5, h.pct_export, role_pct_export) AS pct_export,
           if(h.total_events >= 5, h.pct_failure, role_pct_failure) AS pct_failure,
           if(h.total_events >= 5, h.mean_sensitivity, role_mean_sens) AS mean_sensitivity
    FROM marked_events e
    LEFT JOIN account_habits h ON h.user_id = e.user_id
    LEFT JOIN ingest_user_profiles p ON p.user_id = e.user_id
    LEFT JOIN role_baselines r ON r.privilege_level = p.privilege_level
) m
