SELECT date_trunc('month', date)::DATE AS sale_month, country_then AS country, count(*) AS line_count,
    sum(amount)::DOUBLE AS revenue, count(*) FILTER (country_then <> loaded_country) AS moved_lines
FROM (
    SELECT date, amount, u.country AS loaded_country, coalesce(
        (SELECT last(country ORDER BY valid_from, user_sk) FROM dds_dim_users v
            WHERE v.user_id = u.user_id AND v.valid_from <= date),
        (SELECT first(country ORDER BY valid_from, user_sk) FROM dds_dim_users v WHERE v.user_id = u.user_id)
    ) AS country_then
    FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) JOIN dds_dim_users u USING (user_sk)
)
GROUP BY ALL
