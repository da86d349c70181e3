SELECT order_id, product_id FROM dds_fact_sales JOIN dds_dim_products USING (product_sk)
