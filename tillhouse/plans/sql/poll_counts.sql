-- needs: collections, document_errors, taken_users, taken_products, taken_lines, extended_calendar, stored_lines
-- Staging holds what had arrived before the first run, and what is dated within the second run's lookback.
WITH cut AS (SELECT TIMESTAMPTZ '2026-01-25 11:55:00+00'),
users AS (FROM taken_users WHERE arrived_at < (FROM cut) OR created_at >= (FROM cut)),
products AS (
    SELECT DISTINCT product_id
    FROM taken_products ANTI JOIN dds_dim_products USING (product_id)
    WHERE arrived_at < (FROM cut) OR created_at >= (FROM cut)
    UNION ALL SELECT product_id FROM dds_dim_products
), headers AS (
    SELECT order_id, arg_min(user_id, doc_seq) AS user_id,
        (arg_min(created_at, doc_seq) AT TIME ZONE 'UTC')::DATE AS date
    FROM taken_orders
    WHERE arrived_at < (FROM cut) OR created_at >= (FROM cut)
    GROUP BY order_id
), lines AS (
    SELECT DISTINCT order_id, product_id FROM taken_lines WHERE arrived_at < (FROM cut) OR created_at >= (FROM cut)
), actions AS (
    SELECT event_id, arg_min(user_id, doc_seq) AS user_id,
        (arg_min("timestamp", doc_seq) AT TIME ZONE 'UTC')::DATE AS date
    FROM checked_events
    WHERE errors = '' AND (arrived_at < (FROM cut) OR "timestamp" >= (FROM cut))
    GROUP BY event_id
)
SELECT collection AS item, count(*) FILTER (errors = '' AND doc_time >= (FROM cut)) AS row_count
FROM collections LEFT JOIN document_errors USING (collection)
GROUP BY collection
UNION ALL SELECT 'dim_date', count(*) FROM extended_calendar
UNION ALL SELECT 'dim_users', count(DISTINCT user_id) FROM users
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL
SELECT 'fact_sales', count(*) + (SELECT count(*) FROM dds_fact_sales)
FROM lines JOIN headers USING (order_id) SEMI JOIN users USING (user_id) SEMI JOIN products USING (product_id)
SEMI JOIN extended_calendar USING (date) ANTI JOIN stored_lines USING (order_id, product_id)
UNION ALL
SELECT 'fact_events', count(*) + (SELECT count(*) FROM dds_fact_events)
FROM actions SEMI JOIN users USING (user_id) SEMI JOIN extended_calendar USING (date)
ANTI JOIN dds_fact_events USING (event_id)
UNION ALL
SELECT 'user_versions', (SELECT count(*) FROM dds_dim_users) + count(DISTINCT user_id)
    + count(DISTINCT user_id) FILTER (arrived_at < (FROM cut))
FROM users
