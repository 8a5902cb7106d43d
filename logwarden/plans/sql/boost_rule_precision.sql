-- How well each risk rule matches the analyst labels.
-- uses: rule_boosts, pseudo_labels
SELECT rule_name, count(*) FILTER (points > 0) AS fired,
       count(*) FILTER (points > 0 AND points = boost) AS fired_alone,
       count(*) FILTER (points > 0 AND y_true_pseudo = 1) AS labelled,
       labelled / greatest(fired, 1) AS precision_score,
       labelled / greatest(sum(y_true_pseudo), 1) AS recall_score
FROM (FROM rule_boosts JOIN pseudo_labels USING (event_id))
UNPIVOT (points FOR rule_name IN (offhours_export, stale_action, nonadmin_operation, failed_access,
                                  first_sensitive, cross_sensitive, privilege_mismatch))
GROUP BY rule_name
