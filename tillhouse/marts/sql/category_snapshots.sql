-- needs: sales_seen
SELECT run_date, category, sum(quantity)::BIGINT AS total_units_sold, sum(amount)::DOUBLE AS total_revenue,
    sum(price)::DOUBLE / count(*) AS avg_price, count(DISTINCT order_id) AS total_orders
FROM sales_seen JOIN dds_dim_products USING (product_sk)
WHERE date >= run_date - 30
GROUP BY ALL
