-- needs: staged_products
SELECT *, CASE WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'medium' ELSE 'premium' END AS price_category
FROM (
    SELECT product_id, coalesce(s.name, d.name) AS name, coalesce(s.category, d.category) AS category,
        coalesce(s.price, d.price) AS price, d.product_sk IS NULL AS is_new
    FROM staged_products s FULL JOIN dds_dim_products d USING (product_id)
)
