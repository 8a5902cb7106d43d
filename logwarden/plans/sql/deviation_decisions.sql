-- The log, scored by its deviations, with the policy applied.
-- uses: deviation_risk
WITH scored_events AS (SELECT * FROM deviation_risk)
{decided_events}
