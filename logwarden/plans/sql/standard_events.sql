-- The standard form of whichever raw events it is applied to.
SELECT *,
       CASE resource_sensitivity WHEN 'low' THEN 1 WHEN 'high' THEN 3 WHEN 'restricted' THEN 4
           ELSE 2 END AS sensitivity_score,
       CASE time_classification WHEN 'weekend' THEN 1 WHEN 'unusual_hours' THEN 2
           WHEN 'night' THEN 3 ELSE 0 END AS time_risk_score,
       CASE action WHEN 'file_access' THEN 2 WHEN 'sql_query' THEN 2 WHEN 'admin_operation' THEN 3
           WHEN 'export_data' THEN 4 ELSE 1 END AS action_risk_score,
       hour(timestamp)::INT AS hour,
       (isodow(timestamp) - 1)::INT AS dow,
       month(timestamp)::INT AS month,
       strftime(timestamp, '%Y-%m') AS year_month,
       if(isodow(timestamp) >= 6, 1, 0) AS is_weekend,
       if(time_classification IN ('night', 'unusual_hours'), 1, 0) AS is_offhours,
       if(action = 'export_data', 1, 0) AS is_export,
       if(status = 'failure', 1, 0) AS is_failure
FROM (
    SELECT * EXCLUDE (action, resource_sensitivity, status, time_classification),
           lower(regexp_replace(
               COLUMNS(['action', 'resource_sensitivity', 'status', 'time_classification']),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    FROM raw_events
)
