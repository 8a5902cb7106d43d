-- Attributable events in eight batches, with the watermark before their batch and after the last.
-- uses: ingest_access_log
WITH batched AS (
    SELECT *
    FROM (SELECT *, 8 * (row_number() OVER (ORDER BY event_id) - 1) // count(*) OVER () AS batch
          FROM ingest_access_log)
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), watermarks AS (
    SELECT batch,
           max(max(timestamp))
               OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 HOUR AS watermark_before,
           max(max(timestamp)) OVER () - INTERVAL 1 HOUR AS last_watermark
    FROM batched
    GROUP BY batch
)
SELECT * FROM batched JOIN watermarks USING (batch)
