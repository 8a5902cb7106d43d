-- Each event against its account's strictly earlier events. Adding and subtracting 2^52 rounds a
-- double half to even.
-- uses: ingest_access_log
SELECT * EXCLUDE (is_offhours, is_export, is_failure, sensitivity_score),
       (is_offhours * (1 - pct_offhours) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4 offhours_deviation,
       (is_export * (1 - pct_export) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4 AS export_deviation,
       (is_failure * (1 - pct_failure) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4 AS failure_deviation,
       (greatest(0, sensitivity_score - mean_sensitivity) * 1e4 + pow(2, 52) - pow(2, 52)) / 1e4
           AS sensitivity_above_base
FROM (
    SELECT event_id, user_id, timestamp, is_offhours, is_export, is_failure, sensitivity_score,
           count(*) OVER past AS prior_events,
           if(prior_events < 5, 0.25, sum(is_offhours) OVER past / prior_events) AS pct_offhours,
           if(prior_events < 5, 0.15, sum(is_export) OVER past / prior_events) AS pct_export,
           if(prior_events < 5, 0.05, sum(is_failure) OVER past / prior_events) AS pct_failure,
           if(prior_events < 5, 2, sum(sensitivity_score) OVER past / prior_events) mean_sensitivity
    FROM ingest_access_log
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW past AS (PARTITION BY user_id ORDER BY epoch_us(timestamp)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
