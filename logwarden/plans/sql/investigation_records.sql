-- The fifty top alerts with their context.
-- uses: filtered_alerts, alert_texts, log_features
SELECT event_id, alert_rank, alert_label, f.user_id, status, source_ip, signals, recommendation,
       days_inactive, total_events, pct_offhours, pct_export, pct_failure, mean_sensitivity,
       offhours_deviation, export_deviation
FROM filtered_alerts JOIN alert_texts USING (event_id) JOIN log_features f USING (event_id)
WHERE alert_rank <= 50
