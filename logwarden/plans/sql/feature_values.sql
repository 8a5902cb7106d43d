-- One row per event and feature.
-- uses: event_features
SELECT event_id, feature, value
FROM (SELECT event_id, COLUMNS(* EXCLUDE (
          event_id, timestamp, user_id, resource, department, privilege_level, total_events,
          pct_offhours, pct_export, pct_failure, mean_sensitivity))::DOUBLE
      FROM event_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (event_id))))
