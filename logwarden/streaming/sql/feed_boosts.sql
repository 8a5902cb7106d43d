-- Feed events with their features and rule points.
-- uses: feed_features
WITH features AS (SELECT * FROM feed_features)
{boosted_events}
