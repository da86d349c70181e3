-- needs: staging_outcomes, staged_users, staged_orders, staged_events
-- needs: users_versioned_every_run, appended_sales, appended_events
WITH owned (table_name, user_id) AS (
    SELECT 'stg_users', user_id FROM staged_users
    UNION ALL SELECT 'stg_orders', user_id FROM staged_orders
    UNION ALL SELECT 'stg_events', user_id FROM staged_events
    UNION ALL SELECT 'quarantine', user_id FROM staging_outcomes WHERE NOT taken GROUP BY collection, doc_seq, user_id
    UNION ALL SELECT 'dim_users', user_id FROM users_versioned_every_run
    UNION ALL SELECT 'fact_sales', user_id FROM dds_fact_sales LEFT JOIN dds_dim_users USING (user_sk)
    UNION ALL SELECT 'fact_sales', user_id FROM appended_sales
    UNION ALL SELECT 'fact_events', user_id FROM dds_fact_events LEFT JOIN dds_dim_users USING (user_sk)
    UNION ALL SELECT 'fact_events', user_id FROM appended_events
    UNION ALL SELECT 'user_behavior', user_id
    FROM (SELECT user_id FROM appended_sales UNION SELECT user_id FROM appended_events)
), fates (table_name, fate) AS (
    VALUES ('stg_users', 'deleted'), ('stg_orders', 'masked'), ('stg_events', 'deleted'), ('quarantine', 'deleted'),
        ('dim_users', 'masked'), ('fact_sales', 'kept'), ('fact_events', 'deleted'), ('user_behavior', 'deleted')
), marked AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM staged_users WHERE NOT is_active), false) AS erased FROM owned
)
SELECT table_name, count(*) FILTER (erased AND fate = 'deleted') AS rows_deleted,
    count(*) FILTER (erased AND fate = 'masked') AS rows_masked, count(erased) - rows_deleted AS rows_left,
    count(DISTINCT user_id) FILTER (NOT erased AND user_id <> 'erased') AS users_left
FROM fates LEFT JOIN marked USING (table_name)
GROUP BY table_name
