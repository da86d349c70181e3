-- needs: daily_sales, category_performance, user_behavior, top_products, daily_active_users
-- needs: restated_daily_sales, restated_active_users
SELECT 'daily_sales' AS mart, count(*) AS rows_written, (SELECT count(*) FROM restated_daily_sales) AS rows_stored
FROM daily_sales
UNION ALL SELECT 'category_performance', count(*), (SELECT count(*) FROM category_snapshots) FROM category_performance
UNION ALL SELECT 'user_behavior', count(*), count(*) FROM user_behavior
UNION ALL SELECT 'top_products', count(*), count(*) FROM top_products
UNION ALL SELECT 'daily_active_users', count(*), (SELECT count(*) FROM restated_active_users) FROM daily_active_users
