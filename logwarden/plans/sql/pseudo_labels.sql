-- The analyst rules that each logged event meets.
-- uses: log_features
WITH features AS (SELECT * FROM log_features)
SELECT event_id, rule_a, rule_b, rule_c, rule_d, rule_e, rule_f, rule_g, y_true_pseudo
FROM (
{labelled_events}
)
