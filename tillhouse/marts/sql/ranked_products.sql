SELECT product_id, name AS product_name, category, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(amount) AS total_revenue, row_number() OVER (ORDER BY sum(amount) DESC, product_id) AS rank
FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) JOIN dds_dim_products USING (product_sk)
WHERE date >= DATE '2025-12-01'
GROUP BY product_id, name, category
