-- Uploaded events with their features and rule points.
-- uses: batch_features
WITH features AS (SELECT * FROM batch_features)
{boosted_events}
