SELECT country, age_group, price_category, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS customers
FROM (
    SELECT *,
        CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' ELSE '50+' END
            AS age_group,
        CASE WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'medium' ELSE 'premium' END AS price_category
    FROM dds_fact_sales JOIN dds_dim_users USING (user_sk) JOIN dds_dim_products USING (product_sk)
)
GROUP BY CUBE (country, age_group, price_category)
HAVING count(*) > 0
