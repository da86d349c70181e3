SELECT DISTINCT user_id, date
FROM dds_fact_events JOIN dds_dim_date USING (date_sk) JOIN dds_dim_users USING (user_sk)
