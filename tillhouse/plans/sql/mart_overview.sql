-- needs: restated_daily_sales, category_snapshots, user_behavior, top_products, restated_active_users
SELECT 'daily_sales' AS mart, sale_date::VARCHAR AS row_key, refreshed_on AS loaded_on, unique_customers AS volume,
    total_revenue AS amount, total_orders, NULL::BIGINT AS rank, NULL::BIGINT AS new_users
FROM restated_daily_sales
UNION ALL SELECT 'category_performance', category, run_date, total_units_sold, total_revenue, total_orders, NULL, NULL
FROM category_snapshots
UNION ALL SELECT 'user_behavior', user_id, DATE '2025-12-31', total_events, total_spent, total_orders, NULL, NULL
FROM user_behavior
UNION ALL SELECT 'top_products', product_id, DATE '2025-12-31', total_quantity_sold, total_revenue, NULL, rank, NULL
FROM top_products
UNION ALL SELECT 'daily_active_users', date::VARCHAR, run_date, dau, NULL, NULL, NULL, new_users
FROM restated_active_users
