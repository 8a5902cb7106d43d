-- The export policy for whichever scored events it is applied to.
SELECT *,
       CASE WHEN is_export = 0 THEN 0
            WHEN severity = 'CRITICAL' THEN 1
            WHEN stale_account_active = 1 THEN 2
            WHEN sensitivity_score >= 3 AND is_offhours = 1 THEN 3
            WHEN is_failure = 1 THEN 4
            WHEN severity = 'HIGH' THEN 5
            WHEN is_first_time_resource = 1 AND sensitivity_score >= 3 THEN 6
            WHEN is_offhours = 1 AND pct_export < 0.05 THEN 7
            WHEN cross_dept_access = 1 AND sensitivity_score >= 3 THEN 8
            WHEN severity = 'MEDIUM' THEN 9
            WHEN is_weekend = 1 THEN 10
            ELSE 11 END AS rule_no,
       printf('DLP-%03d', rule_no) AS dlp_policy_rule,
       CASE WHEN rule_no = 0 THEN 'ALLOW' WHEN rule_no <= 4 THEN 'BLOCK'
            WHEN rule_no <= 8 THEN 'QUARANTINE' ELSE 'MONITOR' END AS dlp_action,
       CASE WHEN rule_no = 0 THEN 'No action' WHEN rule_no <= 4 THEN 'Immediate'
            WHEN rule_no <= 8 THEN '< 4 hours' ELSE '< 24 hours' END AS dlp_sla,
       ['Non-export action — logged for audit trail only',
        'CRITICAL-risk export event — automatic block',
        'Stale account (' || days_inactive || ' days inactive) attempting export',
        'High-sensitivity data export during off-hours',
        'Failed export attempt — possible exfiltration probe blocked',
        'HIGH-risk export — held for analyst review',
        'First-time export of high-sensitivity resource',
        'Off-hours export by user with no export history',
        'Cross-department export of sensitive data',
        'MEDIUM-risk export — logged for periodic review',
        'Weekend export — logged for review',
        'All export actions monitored by policy'][rule_no + 1] AS dlp_justification
FROM scored_events
