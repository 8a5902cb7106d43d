-- Features by their correlation with risk.
-- uses: feature_values, score_events
SELECT feature, count(*) AS events,
       abs(nullif(corr(value, risk_score), 'NaN'::DOUBLE)) AS importance,
       row_number() OVER (ORDER BY importance DESC NULLS LAST, feature)::INT AS importance_rank,
       importance_rank <= 5 AS in_top_five
FROM feature_values JOIN score_events USING (event_id)
GROUP BY feature
