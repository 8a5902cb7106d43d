-- The export rules by how often they decide.
-- uses: dlp_decisions
SELECT dlp_policy_rule, dlp_action, count(*) AS events,
       row_number() OVER (ORDER BY count(*) DESC, dlp_policy_rule)::INT AS rule_rank
FROM dlp_decisions
WHERE dlp_policy_rule <> 'DLP-000'
GROUP BY dlp_policy_rule, dlp_action
