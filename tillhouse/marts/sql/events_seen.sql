-- needs: refreshes
SELECT * FROM dds_fact_events JOIN refreshes ON loaded_at < facts_end JOIN dds_dim_date USING (date_sk)
