-- Each event once, as timely if a copy of it came ahead of the watermark, in eight batches.
-- uses: ingest_access_log
WITH batched AS (
    SELECT *, 8 * (row_number() OVER (ORDER BY event_id) - 1) // count(*) OVER () AS batch
    FROM ingest_access_log
), watermarks AS (
    SELECT batch,
           max(max(timestamp))
               OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 HOUR AS watermark_before
    FROM batched
    GROUP BY batch
)
SELECT timestamp, user_id, username, action, resource, resource_sensitivity, status, source_ip,
       time_classification,
       CASE WHEN bool_and(timestamp IS NULL OR (timestamp <= watermark_before) IS TRUE) THEN 'late'
            ELSE 'timely' END AS state
FROM batched JOIN watermarks USING (batch)
GROUP BY ALL
