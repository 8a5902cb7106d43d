-- The headline figures of the dashboard.
-- uses: forest_decisions
SELECT count(*) AS total_events, count(*) FILTER (risk_score >= 40) AS flagged_events,
       flagged_events / nullif(count(*), 0) AS flagged_share,
       count(*) FILTER (severity = 'CRITICAL') AS critical_events,
       count(*) FILTER (dlp_action = 'BLOCK') AS blocked_events,
       count(DISTINCT user_id) AS users_monitored,
       coalesce(list_sort(list_distinct(list(department))), []) AS departments
FROM forest_decisions
