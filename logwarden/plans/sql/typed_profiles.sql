-- The standard form of whichever directory rows it is applied to.
SELECT *, if(days_inactive > 30, 1, 0) AS stale_account,
       round((DATE '2026-06-14' - hire_date) / 30, 1) + 0 AS tenure_months
FROM (
    SELECT * REPLACE (
        [trim(s, ' ') FOR s IN string_split(systems_access, '|') IF trim(s, ' ') <> '']
            AS systems_access,
        coalesce(is_active, true) AS is_active,
        if(regexp_full_match(hire_date, '\d{4}-\d\d-\d\d') AND hire_date >= '0001',
           try_cast(hire_date AS DATE), NULL) AS hire_date)
    FROM raw_profiles
)
