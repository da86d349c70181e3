SELECT user_id, count(DISTINCT event_id) AS total_events, count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT order_id) AS total_orders, coalesce(sum(amount), 0)::DOUBLE AS total_spent,
    coalesce(min(date), DATE '2025-12-31') AS first_active_date,
    coalesce(max(date), DATE '2025-12-31') AS last_active_date
FROM (FROM dds_fact_events JOIN dds_dim_date USING (date_sk) UNION ALL BY NAME FROM dds_fact_sales)
JOIN dds_dim_users USING (user_sk)
GROUP BY user_id
