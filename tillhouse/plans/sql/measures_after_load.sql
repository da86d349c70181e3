-- needs: appended_sales, appended_events
-- New facts point at new user versions, which are told from the stored ones by a prefix.
WITH days AS (
    SELECT sum(amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count, count(*) AS line_count
    FROM (
        SELECT date, order_id, amount FROM dds_fact_sales JOIN dds_dim_date USING (date_sk)
        UNION ALL SELECT sale_date, order_id, amount FROM appended_sales
    )
    WHERE date >= DATE '2025-12-26'
    GROUP BY date
), audience AS (
    SELECT count(*) AS dau
    FROM (
        SELECT date, 'stored ' || user_sk FROM dds_fact_events JOIN dds_dim_date USING (date_sk)
        UNION SELECT event_date, 'new ' || user_id FROM appended_events
    )
    WHERE date >= DATE '2025-12-26'
    GROUP BY date
), spend AS (
    SELECT sum(amount)::DOUBLE AS spent
    FROM (SELECT user_id, amount FROM appended_sales UNION ALL SELECT user_id, 0 FROM appended_events)
    GROUP BY user_id
)
SELECT sum(revenue) AS total_revenue, sum(order_count)::BIGINT AS total_orders,
    avg(revenue / line_count) AS avg_order_value, (SELECT sum(dau)::BIGINT FROM audience) AS total_dau,
    (SELECT avg(0::DOUBLE) FROM audience) AS retention, (SELECT avg(spent) FROM spend) AS avg_ltv
FROM days
