-- Events per month, against the month before.
WITH months AS (
    SELECT date_trunc('month', timestamp) AS first_day, count(*) AS n
    FROM access_log WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS year_month, m.n AS n_events, m.n / p.n AS ratio_to_previous
FROM months m LEFT JOIN months p ON p.first_day = m.first_day - INTERVAL 1 MONTH
