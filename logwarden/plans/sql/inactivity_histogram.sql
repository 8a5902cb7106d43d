-- Accounts in thirty bins of days inactive.
-- uses: user_baselines
WITH accounts AS (
    SELECT days_inactive::BIGINT AS days, stale_account,
           min(days) OVER () AS lo, max(days) OVER () AS hi,
           if(hi = lo, 0, least(30 * (days - lo) // (hi - lo), 29)) AS bin
    FROM user_baselines WHERE days_inactive IS NOT NULL
), bins AS (
    SELECT unnest(range(30))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM accounts)
)
SELECT b.bin, b.lo + b.bin * (b.hi - b.lo) / 30 AS lower_edge,
       b.lo + (b.bin + 1) * (b.hi - b.lo) / 30 AS upper_edge,
       count(days) AS users, count(*) FILTER (stale_account = 1) AS stale_users
FROM bins b LEFT JOIN accounts a ON a.bin = b.bin
GROUP BY ALL
