-- Rule points for whichever features it is applied to.
SELECT *,
       20 * is_offhours * is_export * (sensitivity_score >= 3)::INT AS offhours_export,
       if(stale_account_active = 1 AND action IN ('export_data', 'admin_operation'), 15, 0)
           AS stale_action,
       12 * admin_op_by_nonadmin AS nonadmin_operation,
       10 * is_failure AS failed_access,
       10 * is_first_time_resource * (sensitivity_score >= 3)::INT AS first_sensitive,
       8 * cross_dept_access * (sensitivity_score >= 3)::INT AS cross_sensitive,
       8 * priv_mismatch AS privilege_mismatch,
       offhours_export + stale_action + nonadmin_operation + failed_access + first_sensitive
           + cross_sensitive + privilege_mismatch AS boost,
       if(time_classification = 'business_hours' AND sensitivity_score <= 2
          AND is_failure + admin_op_by_nonadmin + is_first_time_resource + cross_dept_access = 0,
          1, 0) AS is_routine
FROM features
