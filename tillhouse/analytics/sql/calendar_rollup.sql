SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
    count(DISTINCT date) AS selling_days, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (isodow(date) >= 6), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS weekend_share
FROM dds_fact_sales JOIN dds_dim_date USING (date_sk)
GROUP BY ROLLUP (1, 2, 3)
HAVING count(*) > 0
