-- Each signal in plain English.
-- uses: event_signals, quoted_values
SELECT event_id, signal_no, CASE signal_code
    WHEN 'offhours_rare' THEN 'Accessed during ' || time_class
        || ' — this user only works off-hours ' || detail
        || '% of the time, making this highly unusual'
    WHEN 'offhours' THEN 'Access during ' || time_class
    WHEN 'export_rare'
        THEN 'Data export by a user who rarely exports (historical export rate: ' || detail || '%)'
    WHEN 'export' THEN 'Data export action'
    WHEN 'sensitive' THEN 'Target resource ''' || resource || ''' is classified '
        || resource_sensitivity || '-sensitivity'
    WHEN 'above_baseline' THEN 'Accessing data ' || detail
        || ' sensitivity levels above this user''s typical access level'
    WHEN 'first_time' THEN 'First time this user has ever accessed ''' || resource || ''''
    WHEN 'priv_mismatch' THEN 'Privilege mismatch: ''user''-tier user accessing '
        || resource_sensitivity || '-sensitivity data'
    WHEN 'nonadmin' THEN 'Administrative operation performed by non-admin account (privilege: '
        || privilege_level || ')'
    WHEN 'cross_dept' THEN 'Cross-department access: ' || department || ' user accessing '''
        || resource || ''', which is outside their department''s typical systems'
    WHEN 'stale' THEN 'Account was inactive for ' || detail
        || ' days before this access (dormant account reactivation risk)'
    WHEN 'failure'
        THEN 'Access attempt failed — possible credential probing or unauthorized access attempt'
    ELSE 'Statistical deviation from established behavioral pattern (Isolation Forest model'
        || ' detected unusual combination of features)'
    END AS sentence
FROM event_signals JOIN quoted_values USING (event_id)
