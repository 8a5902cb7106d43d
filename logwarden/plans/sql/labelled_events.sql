-- The analyst rules for whichever features it is applied to.
SELECT *,
       is_failure * (sensitivity_score >= 3)::INT * is_offhours AS rule_a,
       is_export * stale_account_active * is_offhours AS rule_b,
       if(action = 'admin_operation' AND sensitivity_score >= 3 AND privilege_level = 'user', 1, 0)
           AS rule_c,
       is_first_time_resource * (sensitivity_score >= 3)::INT * is_offhours AS rule_d,
       is_export * is_offhours * (sensitivity_score >= 3)::INT AS rule_e,
       cross_dept_access * (sensitivity_score >= 3)::INT * (is_offhours | is_first_time_resource)
           AS rule_f,
       admin_op_by_nonadmin AS rule_g,
       greatest(rule_a, rule_b, rule_c, rule_d, rule_e, rule_f, rule_g) AS y_true_pseudo
FROM features
