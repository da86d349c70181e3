-- needs: restated_daily_sales, restated_active_users
WITH due (mart, date, users, other_count, revenue) AS (
    SELECT 'daily_sales', date, count(DISTINCT user_sk), count(DISTINCT order_id), sum(amount)::DOUBLE
    FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) GROUP BY date
    UNION ALL
    SELECT 'daily_active_users', date, count(DISTINCT user_sk),
        (SELECT count(*) FROM dds_dim_users WHERE is_current AND valid_from = date), NULL
    FROM dds_fact_events JOIN dds_dim_date USING (date_sk) GROUP BY date
), earlier (mart, date, users, other_count, revenue, loaded_on) AS (
    SELECT 'daily_sales', sale_date, unique_customers, total_orders, total_revenue, refreshed_on
    FROM restated_daily_sales
    UNION ALL SELECT 'daily_active_users', date, dau, new_users, NULL, run_date FROM restated_active_users
)
SELECT mart, date,
    CASE WHEN e.users IS NULL THEN 'added'
        WHEN (e.users, e.other_count, e.revenue) IS DISTINCT FROM (d.users, d.other_count, d.revenue) THEN 'restated'
        ELSE 'kept' END AS action,
    if(action = 'kept', e.loaded_on, DATE '2026-01-01') AS loaded_on,
    e.users AS users_before, d.users AS users_after, e.revenue AS revenue_before, d.revenue AS revenue_after
FROM due d LEFT JOIN earlier e USING (mart, date)
