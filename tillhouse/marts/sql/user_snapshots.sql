-- needs: sales_seen, events_seen
SELECT run_date, user_id, count(DISTINCT event_id) AS total_events, count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT order_id) AS total_orders, coalesce(sum(amount), 0)::DOUBLE AS total_spent,
    coalesce(min(date), run_date) AS first_active_date, coalesce(max(date), run_date) AS last_active_date
FROM (FROM events_seen UNION ALL BY NAME SELECT * EXCLUDE (date) FROM sales_seen)
JOIN dds_dim_users USING (user_sk)
WHERE is_current
GROUP BY run_date, user_id
