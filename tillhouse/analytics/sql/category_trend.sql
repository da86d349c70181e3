WITH daily AS (
    SELECT category, date AS sale_date, sum(amount) AS amount
    FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) JOIN dds_dim_products USING (product_sk)
    GROUP BY ALL
), series AS (
    SELECT category, unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily))::DATE
        AS sale_date
    FROM (SELECT DISTINCT category FROM daily)
)
SELECT category, sale_date, coalesce(amount, 0)::DOUBLE AS revenue,
    (sum(coalesce(amount, 0)) OVER (by_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (lag(coalesce(amount, 0), 7) OVER by_day)::DOUBLE AS revenue_week_before,
    (sum(coalesce(amount, 0)) OVER (PARTITION BY category, date_trunc('month', sale_date) ORDER BY sale_date))::DOUBLE
        AS revenue_month_to_date
FROM series LEFT JOIN daily USING (category, sale_date)
WINDOW by_day AS (PARTITION BY category ORDER BY sale_date)
