-- The signals of each event, in order. Adding and subtracting 2^52 rounds a double half to even.
-- uses: log_features
WITH listed AS (
    SELECT *, [code FOR code IN [
        CASE WHEN offhours_deviation > 0.5 THEN 'offhours_rare'
             WHEN is_offhours = 1 THEN 'offhours' END,
        CASE WHEN export_deviation > 0.5 THEN 'export_rare' WHEN is_export = 1 THEN 'export' END,
        if(sensitivity_score >= 3, 'sensitive', NULL),
        if(sensitivity_above_base > 0.5, 'above_baseline', NULL),
        if(is_first_time_resource = 1, 'first_time', NULL),
        if(priv_mismatch = 1, 'priv_mismatch', NULL),
        if(admin_op_by_nonadmin = 1, 'nonadmin', NULL),
        if(cross_dept_access = 1, 'cross_dept', NULL),
        if(stale_account_active = 1, 'stale', NULL),
        if(is_failure = 1, 'failure', NULL)
    ] IF code IS NOT NULL] AS applying, if(applying = [], ['statistical'], applying) AS codes
    FROM log_features
)
SELECT event_id, signal_no, signal_code,
       CASE signal_code
           WHEN 'offhours_rare'
               THEN ((1 - offhours_deviation) * 100 + pow(2, 52) - pow(2, 52))::INT::TEXT
           WHEN 'export_rare'
               THEN ((1 - export_deviation) * 100 + pow(2, 52) - pow(2, 52))::INT::TEXT
           WHEN 'above_baseline'
               THEN printf('%.1f', (sensitivity_above_base * 10 + pow(2, 52) - pow(2, 52)) / 10)
           WHEN 'stale' THEN days_inactive::TEXT
       END AS detail
FROM (SELECT *, generate_subscripts(codes, 1)::INT AS signal_no, unnest(codes) AS signal_code
      FROM listed)
