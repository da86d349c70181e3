-- needs: taken_users
SELECT user_id, first_name, last_name, email, phone, country, age,
    first(registration_date) OVER arrivals AS registration_date, is_active, lifetime_value,
    first(created_at) OVER arrivals AS created_at
FROM taken_users
WINDOW arrivals AS (PARTITION BY user_id ORDER BY doc_seq)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY doc_seq DESC) = 1
