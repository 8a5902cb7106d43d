-- Accounts connected through probing addresses, by plain reachability.
-- uses: ingest_access_log
WITH RECURSIVE probes AS (
    SELECT user_id, source_ip, status FROM ingest_access_log
    WHERE user_id IS NOT NULL AND source_ip IS NOT NULL
    QUALIFY avg(is_failure) OVER (PARTITION BY source_ip) > 0.5
), contacts AS (
    SELECT DISTINCT user_id, source_ip FROM probes
), reach(user_id, other) AS (
    SELECT user_id, user_id FROM contacts
    UNION
    SELECT r.user_id, b.user_id
    FROM reach r JOIN contacts a ON a.user_id = r.other JOIN contacts b USING (source_ip)
)
SELECT r.user_id, min(other) AS group_id, count(DISTINCT other) AS group_accounts,
       count(DISTINCT source_ip) AS group_addresses,
       (SELECT count(*) FROM probes WHERE user_id = r.user_id AND status = 'success') AS successes
FROM reach r JOIN contacts c ON c.user_id = r.other
GROUP BY r.user_id
HAVING group_accounts > 1
