-- The points that each rule gives each event.
-- uses: log_boosts
SELECT event_id, offhours_export, stale_action, nonadmin_operation, failed_access, first_sensitive,
       cross_sensitive, privilege_mismatch, boost, is_routine
FROM log_boosts
