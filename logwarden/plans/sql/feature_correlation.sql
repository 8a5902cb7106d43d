-- The correlation of every two features.
-- uses: feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM feature_values a JOIN feature_values b USING (event_id)
GROUP BY ALL
