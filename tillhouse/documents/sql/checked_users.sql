SELECT *, concat_ws(',',
    if(age BETWEEN 18 AND 120, NULL, 'age'),
    if(length(country) >= 2, NULL, 'country'),
    if(created_at IS NULL, 'created_at', NULL),
    if(contains(email, '@') AND contains(email, '.'), NULL, 'email'),
    if(length(first_name) BETWEEN 1 AND 100, NULL, 'first_name'),
    if(is_active IS NULL, 'is_active', NULL),
    if(length(last_name) BETWEEN 1 AND 100, NULL, 'last_name'),
    if(lifetime_value >= 0 AND NOT isnan(lifetime_value), NULL, 'lifetime_value'),
    if(starts_with(phone, '+') AND length(phone) >= 7, NULL, 'phone'),
    if(registration_date IS NULL, 'registration_date', NULL),
    if(user_id IS NULL, 'user_id', NULL)
) AS errors
FROM shop_users
