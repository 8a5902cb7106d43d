-- The log, scored by the full detector, with the policy applied.
-- uses: forest_risk
WITH scored_events AS (SELECT * FROM forest_risk)
{decided_events}
