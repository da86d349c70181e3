WITH own_checks AS (
    SELECT 'dds_dim_date' AS table_name, count(*) - count(DISTINCT date_sk) AS primary_key,
        count(*) FILTER (date_sk IS NULL OR date IS NULL) AS not_null, count(*) - count(DISTINCT date) AS natural_key
    FROM dds_dim_date
    UNION ALL
    SELECT 'dds_dim_users', count(*) - count(DISTINCT user_sk),
        count(*) - (SELECT count(*) FROM dds_dim_users WHERE COLUMNS(* EXCLUDE (valid_to, is_current)) IS NOT NULL),
        count(*) FILTER (is_current) - count(DISTINCT user_id) FILTER (is_current)
    FROM dds_dim_users
    UNION ALL
    SELECT 'dds_dim_products', count(*) - count(DISTINCT product_sk),
        count(*) - (SELECT count(*) FROM dds_dim_products WHERE COLUMNS(*) IS NOT NULL),
        count(*) - count(DISTINCT product_id)
    FROM dds_dim_products
    UNION ALL
    SELECT 'dds_fact_sales', count(*) - count(DISTINCT sale_sk),
        count(*) - (SELECT count(*) FROM dds_fact_sales WHERE COLUMNS(*) IS NOT NULL),
        count(*) - count(DISTINCT (order_id, product_sk))
    FROM dds_fact_sales
    UNION ALL
    SELECT 'dds_fact_events', count(*) - count(DISTINCT event_sk),
        count(*) - (SELECT count(*) FROM dds_fact_events WHERE COLUMNS(* EXCLUDE (referrer)) IS NOT NULL),
        count(*) - count(DISTINCT event_id)
    FROM dds_fact_events
)
SELECT table_name, unnest(['primary_key', 'not_null', 'natural_key']) AS check_name,
    unnest([primary_key, not_null, natural_key]) AS violations
FROM own_checks
UNION ALL SELECT 'dds_fact_sales', 'date_reference', count(*) FROM dds_fact_sales ANTI JOIN dds_dim_date USING (date_sk)
UNION ALL
SELECT 'dds_fact_sales', 'user_reference', count(*) FROM dds_fact_sales ANTI JOIN dds_dim_users USING (user_sk)
UNION ALL
SELECT 'dds_fact_sales', 'product_reference', count(*) FROM dds_fact_sales ANTI JOIN dds_dim_products USING (product_sk)
UNION ALL
SELECT 'dds_fact_events', 'date_reference', count(*) FROM dds_fact_events ANTI JOIN dds_dim_date USING (date_sk)
UNION ALL
SELECT 'dds_fact_events', 'user_reference', count(*) FROM dds_fact_events ANTI JOIN dds_dim_users USING (user_sk)
