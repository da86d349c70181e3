-- needs: category_snapshots, user_snapshots
SELECT mart, row_key, max(run_date) AS loaded_on, arg_max(total_orders, run_date) AS total_orders,
    arg_max(amount, run_date) AS amount, count(*) - 1 AS versions_removed
FROM (
    SELECT 'category_performance' AS mart, category AS row_key, run_date, total_orders, total_revenue AS amount
    FROM category_snapshots
    UNION ALL SELECT 'user_behavior', user_id, run_date, total_orders, total_spent FROM user_snapshots
)
GROUP BY mart, row_key
