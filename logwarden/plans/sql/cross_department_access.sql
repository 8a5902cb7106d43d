-- Each department's use of unexpected systems.
-- uses: event_features
SELECT department, resource, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (sensitivity_score >= 3) AS sensitive_events,
       count(*) FILTER (is_export = 1) AS exports,
       events / any_value(department_events) AS department_share
FROM (SELECT *, count(*) OVER (PARTITION BY department) AS department_events FROM event_features)
WHERE cross_dept_access = 1
GROUP BY department, resource
