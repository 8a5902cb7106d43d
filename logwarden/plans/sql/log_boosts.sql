-- The log with its features and rule points.
-- uses: log_features
WITH features AS (SELECT * FROM log_features)
{boosted_events}
