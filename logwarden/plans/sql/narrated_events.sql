-- All texts for whichever scored events it is applied to.
-- uses: quoted_values, signal_sentences
SELECT event_id, user_id, risk_score, severity, signals,
       (risk_score + pow(2, 52) - pow(2, 52))::INT AS whole_score,
       CASE severity
           WHEN 'CRITICAL' THEN 'BLOCK + IMMEDIATE INVESTIGATION + escalate to CISO'
           WHEN 'HIGH' THEN 'INVESTIGATE within 4 hours + verify with manager'
           WHEN 'MEDIUM' THEN 'REVIEW in next analyst triage cycle (within 24 hrs)'
           ELSE 'MONITOR — log for audit trail, no immediate action' END AS recommendation,
       printf('%s | %s | %s on %s | Risk %d [%s]',
              moment, username, action, resource, whole_score, severity) AS alert_label,
       printf('%s (%s, %s, privilege: %s) performed ''%s'' on ''%s'' (%s sensitivity) at %s.'
                  || ' Risk Score: %d/100 — %s. Anomaly signals: %s. Recommended action: %s.',
              username, department, job_title, privilege_level, action, resource,
              resource_sensitivity, moment, whole_score, severity, array_to_string(signals, '; '),
              recommendation) AS narrative,
       concat_ws(chr(10),
           'You are a senior cybersecurity analyst. Write a concise 2-3 sentence incident narrative'
               || ' for the following data access event, explaining the risk to a non-technical'
               || ' manager. End with a clear recommended action.',
           '',
           printf('User: %s | Dept: %s | Privilege: %s | Inactive days: %s',
                  username, department, privilege_level, days_inactive),
           printf('Event: %s on %s (%s sensitivity)', action, resource, resource_sensitivity),
           printf('Time: %s (%s)', moment, time_class),
           'Status: ' || status,
           printf('Risk score: %d/100 | Severity: %s', whole_score, severity),
           'Anomaly signals detected:',
           array_to_string(['  - ' || s FOR s IN signals], chr(10))) AS llm_prompt
FROM (SELECT event_id, user_id, risk_score, severity FROM scored_events)
JOIN quoted_values USING (event_id)
JOIN (SELECT event_id, list(sentence ORDER BY signal_no) AS signals
      FROM signal_sentences GROUP BY ALL) USING (event_id)
