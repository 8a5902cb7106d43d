-- Monthly use of the ledger and personnel systems.
-- uses: log_features
SELECT resource, year_month, user_id, department, cross_dept_access,
       count(*) AS events, count(*) FILTER (is_export = 1) AS exports,
       count(*) FILTER (is_failure = 1) AS failures,
       count(*) FILTER (is_offhours = 1) AS offhours_events,
       min(timestamp) AS first_access, max(timestamp) AS last_access
FROM log_features
WHERE resource IN ('GL_System', 'HRIS')
GROUP BY ALL
