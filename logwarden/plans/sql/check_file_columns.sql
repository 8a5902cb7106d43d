-- The missing and extra columns of every upload.
-- uses: upload_records
SELECT file_id, file_name, kind, len(missing_columns) = 0 AS accepted,
       missing_columns, extra_columns
FROM (
    SELECT f.file_id, file_name, kind, coalesce(fields, []) AS header,
           if(kind = 'profiles',
              ['user_id', 'username', 'department', 'job_title', 'privilege_level',
               'systems_access', 'days_inactive', 'is_active'],
              ['timestamp', 'user_id', 'username', 'action', 'resource', 'resource_sensitivity',
               'status', 'source_ip', 'time_classification']) AS needed,
           list_sort([c FOR c IN needed IF NOT list_contains(header, c)]) AS missing_columns,
           list_sort(list_distinct(
               [c FOR c IN header IF c <> '' AND NOT list_contains(needed, c)])) AS extra_columns
    FROM landing_files f
    LEFT JOIN upload_records r ON r.file_id = f.file_id AND record_no = 0
)
