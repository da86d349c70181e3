-- needs: rejection_counts, appended_sales, appended_events
SELECT collection AS item, documents AS row_count FROM rejection_counts WHERE measure = 'valid'
UNION ALL SELECT 'dim_date', count(*) FROM extended_calendar
UNION ALL SELECT 'dim_users', count(*) FROM staged_users
UNION ALL SELECT 'dim_products', count(*) FROM merged_products
UNION ALL SELECT 'fact_sales', count(*) + (SELECT count(*) FROM dds_fact_sales) FROM appended_sales
UNION ALL SELECT 'fact_events', count(*) + (SELECT count(*) FROM dds_fact_events) FROM appended_events
