-- needs: staging_outcomes, staged_users, staged_products, staged_orders, staged_events
WITH too_strict AS (
    SELECT 'users' AS collection, doc_seq FROM shop_users WHERE age < 21
    UNION SELECT 'products', doc_seq FROM shop_products WHERE price > 100
    UNION SELECT 'orders', doc_seq FROM shop_orders WHERE status = 'processing'
    UNION SELECT 'events', doc_seq FROM shop_events WHERE device = 'tablet'
), sent AS (
    SELECT DISTINCT collection, doc_seq, natural_key, taken AS released, taken AND s.doc_seq IS NULL AS taken_at_once
    FROM staging_outcomes LEFT JOIN too_strict s USING (collection, doc_seq)
), final_rows (collection, natural_key, staged_value, staged_time) AS (
    SELECT 'users', user_id, age::VARCHAR, created_at FROM staged_users
    UNION ALL SELECT 'products', product_id, price::VARCHAR, created_at FROM staged_products
    UNION ALL SELECT 'orders', order_id, status, created_at FROM staged_orders
    UNION ALL SELECT 'events', event_id, device, "timestamp" FROM staged_events
)
SELECT collection, doc_seq, natural_key, released,
    bool_or(taken_at_once) OVER (PARTITION BY collection, natural_key) AS was_staged, staged_value, staged_time
FROM sent LEFT JOIN final_rows USING (collection, natural_key)
QUALIFY NOT taken_at_once
