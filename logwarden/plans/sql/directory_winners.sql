-- The one raw directory row that counts for each account.
SELECT * FROM user_profiles
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY last_login DESC NULLS LAST, username, email, department, job_title, privilege_level,
             systems_access, days_inactive, is_active, hire_date) = 1
