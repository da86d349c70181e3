-- needs: staged_users
SELECT * EXCLUDE (user_sk),
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' ELSE '50+' END AS age_group
FROM (
    SELECT * REPLACE (
        if(is_current, DATE '2026-01-25', valid_to) AS valid_to, if(is_current, false, is_current) AS is_current
    )
    FROM dds_dim_users
    UNION ALL BY NAME
    SELECT * EXCLUDE (registration_date, is_active, created_at), DATE '2026-01-25' AS valid_from, true AS is_current
    FROM staged_users
)
