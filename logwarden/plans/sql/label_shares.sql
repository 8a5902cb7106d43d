-- The count, share and rank of each label.
-- uses: ingest_access_log
SELECT field_name, label, count(*) AS events, events / (SELECT count(*) FROM access_log) AS share,
       row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, label)::INT AS label_rank
FROM ingest_access_log
UNPIVOT (label FOR field_name IN (action, time_classification, resource_sensitivity))
GROUP BY field_name, label
