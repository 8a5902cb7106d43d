-- Events in each severity band.
-- uses: score_events
SELECT severity, band_no, count(event_id) AS events,
       (SELECT count(*) FROM access_log) AS total_events,
       count(event_id) / nullif((SELECT count(*) FROM access_log), 0) AS share
FROM (VALUES ('CRITICAL', 1), ('HIGH', 2), ('MEDIUM', 3), ('LOW', 4)) bands(severity, band_no)
LEFT JOIN score_events USING (severity)
GROUP BY severity, band_no
