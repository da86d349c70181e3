-- needs: staged_users
WITH changed AS (
    SELECT user_id, first_name, last_name, email, phone, country, age, lifetime_value FROM staged_users
    EXCEPT
    SELECT user_id, first_name, last_name, email, phone, country, age, lifetime_value
    FROM dds_dim_users
    WHERE is_current
    QUALIFY user_sk = max(user_sk) OVER (PARTITION BY user_id)
)
SELECT * EXCLUDE (user_sk, closes),
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' ELSE '50+' END AS age_group
FROM (
    SELECT * REPLACE (if(closes, DATE '2026-01-25', valid_to) AS valid_to, if(closes, false, is_current) AS is_current)
    FROM (SELECT *, is_current AND user_id IN (SELECT user_id FROM changed) AS closes FROM dds_dim_users)
    UNION ALL BY NAME
    SELECT *, DATE '2026-01-25' AS valid_from, true AS is_current FROM changed
)
