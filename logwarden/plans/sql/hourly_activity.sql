-- Events in each hour of the day.
SELECT h::INT AS hour, count(event_id) AS events
FROM range(24) hours(h) LEFT JOIN access_log ON hour(timestamp) = h
GROUP BY ALL
