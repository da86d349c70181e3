-- needs: refreshes
SELECT * FROM dds_fact_sales JOIN refreshes ON loaded_at < facts_end LEFT JOIN dds_dim_date USING (date_sk)
