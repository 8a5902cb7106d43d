-- The typed rows of the directory uploads.
-- uses: upload_values
SELECT file_id, record_no, cell['user_id'] AS user_id, cell['username'] AS username,
       cell['email'] AS email, cell['department'] AS department, cell['job_title'] AS job_title,
       cell['privilege_level'] AS privilege_level, cell['systems_access'] AS systems_access,
       if(regexp_full_match(cell['last_login'], '\d{4}-\d\d-\d\d') AND cell['last_login'] >= '0001',
          try_cast(cell['last_login'] AS DATE), NULL) AS last_login,
       if(regexp_full_match(cell['days_inactive'], '-?\d+'),
          try_cast(cell['days_inactive'] AS INT), NULL) AS days_inactive,
       CASE lower(cell['is_active']) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
       if(regexp_full_match(cell['hire_date'], '\d{4}-\d\d-\d\d') AND cell['hire_date'] >= '0001',
          try_cast(cell['hire_date'] AS DATE), NULL) AS hire_date
FROM upload_values
WHERE kind = 'profiles' AND reason IS NULL
