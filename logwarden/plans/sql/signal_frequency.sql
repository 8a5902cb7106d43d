-- How often each signal appears.
-- uses: event_signals
SELECT signal_code, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (signals = 1) AS only_signal,
       events / (SELECT count(*) FROM access_log) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS signals FROM event_signals)
JOIN access_log USING (event_id)
GROUP BY signal_code
