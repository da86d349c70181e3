SELECT date AS sale_date, count(*) AS line_count, sum(amount)::DOUBLE AS revenue,
    count(*) FILTER (date < loaded_on - 30) AS missed_lines,
    coalesce(sum(amount) FILTER (date < loaded_on - 30), 0)::DOUBLE AS missed_revenue,
    (max(loaded_on) - date)::INT AS longest_delay_days
FROM (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS loaded_on FROM dds_fact_sales) JOIN dds_dim_date USING (date_sk)
GROUP BY date
