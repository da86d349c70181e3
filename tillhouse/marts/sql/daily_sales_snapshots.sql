-- needs: sales_seen
SELECT run_date, date AS sale_date, sum(amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_sk) AS unique_customers, sum(amount)::DOUBLE / count(*) AS avg_order_value
FROM sales_seen
WHERE date >= run_date - 30
GROUP BY ALL
