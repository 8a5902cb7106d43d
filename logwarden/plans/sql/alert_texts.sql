-- All texts for the events flagged by their deviations.
-- uses: deviation_risk
WITH scored_events AS (SELECT * FROM deviation_risk WHERE is_anomaly = 1)
{narrated_events}
