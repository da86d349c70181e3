SELECT user_id, date, order_id, amount
FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) JOIN dds_dim_users USING (user_sk)
