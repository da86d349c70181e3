-- Every row of the four collections with its natural key and its own time.
SELECT 'users' AS collection, doc_seq, arrived_at, user_id AS natural_key, created_at AS doc_time FROM shop_users
UNION ALL SELECT 'products', doc_seq, arrived_at, product_id, created_at FROM shop_products
UNION ALL SELECT 'orders', doc_seq, arrived_at, order_id, created_at FROM shop_orders
UNION ALL SELECT 'events', doc_seq, arrived_at, event_id, "timestamp" FROM shop_events
