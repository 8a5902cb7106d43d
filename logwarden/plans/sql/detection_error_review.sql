-- Every false alarm and miss with the rules and signals behind it.
-- uses: evaluate_detector, forest_risk, pseudo_labels, event_signals
SELECT event_id, outcome, timestamp, user_id, department, action, resource, ml_score, boost,
       is_routine, risk_score, severity,
       list_where(['offhours_export', 'stale_action', 'nonadmin_operation', 'failed_access',
                   'first_sensitive', 'cross_sensitive', 'privilege_mismatch'],
                  [offhours_export, stale_action, nonadmin_operation, failed_access,
                   first_sensitive, cross_sensitive, privilege_mismatch]::BOOLEAN[]) AS fired_boosts,
       list_where(['rule_a', 'rule_b', 'rule_c', 'rule_d', 'rule_e', 'rule_f', 'rule_g'],
                  [rule_a, rule_b, rule_c, rule_d, rule_e, rule_f, rule_g]::BOOLEAN[]) AS fired_labels,
       signal_codes
FROM (SELECT event_id, outcome FROM evaluate_detector WHERE outcome IN ('FP', 'FN'))
JOIN forest_risk USING (event_id)
JOIN pseudo_labels USING (event_id)
JOIN (SELECT event_id, list(signal_code ORDER BY signal_no) AS signal_codes
      FROM event_signals GROUP BY ALL) USING (event_id)
