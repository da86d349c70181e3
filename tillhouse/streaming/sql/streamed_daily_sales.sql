-- needs: successive_runs, successive_sales
-- Each batch gives every user a new version, so a customer is a user in one batch.
SELECT sale_date, sum(amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT version) AS unique_customers, sum(amount)::DOUBLE / count(*) AS avg_order_value,
    run_date AS refreshed_on
FROM (
    SELECT sale_date, order_id, amount, loaded_on, loaded_on || ' ' || user_id AS version FROM successive_sales
    UNION ALL
    SELECT date, order_id, amount, DATE '2025-12-31', user_sk::VARCHAR
    FROM dds_fact_sales JOIN dds_dim_date USING (date_sk)
)
JOIN successive_runs ON loaded_on <= run_date AND sale_date >= run_date - 30
GROUP BY sale_date, run_date
QUALIFY run_date = max(run_date) OVER (PARTITION BY sale_date)
