-- needs: taken_users
WITH changes AS (
    SELECT *, (first_name, last_name, email, phone, country, age, lifetime_value) AS state
    FROM (SELECT DISTINCT * FROM taken_users)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY doc_seq)
)
SELECT user_id, (row_number() OVER history)::INT AS version, first_name, last_name, email, phone, country, age,
    lifetime_value, (arrived_at AT TIME ZONE 'UTC')::DATE AS valid_from, lead(valid_from) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY doc_seq)
