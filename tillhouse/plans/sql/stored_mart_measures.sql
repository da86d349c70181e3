-- needs: restated_daily_sales, restated_active_users, user_behavior, active_users_weekly
SELECT sum(total_revenue) AS total_revenue, sum(total_orders)::BIGINT AS total_orders,
    avg(avg_order_value) AS avg_order_value,
    (SELECT sum(dau)::BIGINT FROM restated_active_users) AS total_dau,
    (SELECT 100 * avg(dau_wau_ratio) FROM restated_active_users) AS retention,
    (SELECT avg(total_spent) FROM user_behavior) AS avg_ltv,
    (SELECT 100 * avg(dau_wau_ratio) FROM active_users_weekly) AS weekly_retention
FROM restated_daily_sales
