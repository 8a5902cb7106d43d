-- Totals of the audit trail.
-- uses: dlp_audit_log
SELECT count(*) AS total_events, count(*) FILTER (is_export = 1) AS export_events,
       count(*) FILTER (dlp_action = 'BLOCK') AS blocked,
       count(*) FILTER (dlp_action = 'QUARANTINE') AS quarantined,
       count(*) FILTER (dlp_action = 'MONITOR') AS monitored,
       count(*) FILTER (dlp_action = 'ALLOW') AS allowed,
       blocked / nullif(total_events, 0) AS blocked_pct, blocked AS exfil_prevented
FROM dlp_audit_log
