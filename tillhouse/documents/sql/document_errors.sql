-- needs: checked_users, checked_products, checked_orders, checked_events
SELECT 'users' AS collection, created_at AS doc_time, errors FROM checked_users
UNION ALL SELECT 'products', created_at, errors FROM checked_products
UNION ALL SELECT 'orders', created_at, errors FROM checked_orders
UNION ALL SELECT 'events', "timestamp", errors FROM checked_events
