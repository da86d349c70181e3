-- needs: checked_events, taken_users, taken_products, taken_orders
-- Every row of the four collections with its failing fields, and whether staging takes it.
SELECT 'users' AS collection, doc_seq, arrived_at, user_id AS natural_key, user_id, errors,
    doc_seq IN (SELECT doc_seq FROM taken_users) AS taken
FROM checked_users
UNION ALL SELECT 'products', doc_seq, arrived_at, product_id, NULL, errors, errors = '' FROM checked_products
UNION ALL SELECT 'orders', doc_seq, arrived_at, order_id, user_id, errors, doc_seq IN (SELECT doc_seq FROM taken_orders)
FROM checked_orders
UNION ALL SELECT 'events', doc_seq, arrived_at, event_id, user_id, errors, errors = '' FROM checked_events
