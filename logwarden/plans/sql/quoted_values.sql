-- Each event as its texts quote it.
-- uses: log_features
SELECT event_id,
       coalesce(strftime(timestamp, '%Y-%m-%d %H:%M:%S'), 'unknown') AS moment,
       coalesce(replace(time_classification, '_', ' '), 'unknown') AS time_class,
       coalesce(COLUMNS(['username', 'department', 'job_title', 'privilege_level', 'days_inactive',
                         'action', 'resource', 'resource_sensitivity', 'status'])::TEXT, 'unknown')
FROM log_features
