-- needs: successive_runs, taken_users, taken_products, taken_lines, extended_calendar, stored_lines
-- Each line as it stood in the first run in which it could be loaded.
WITH users AS (SELECT DISTINCT run_date, user_id FROM taken_users JOIN successive_runs ON arrived_at < arrivals_end),
headers AS (
    SELECT run_date, order_id, arg_min(user_id, doc_seq) AS user_id,
        (arg_min(created_at, doc_seq) AT TIME ZONE 'UTC')::DATE AS date
    FROM taken_orders JOIN successive_runs ON arrived_at < arrivals_end
    GROUP BY run_date, order_id
), lines AS (
    FROM taken_lines JOIN successive_runs ON arrived_at < arrivals_end
    QUALIFY row_number() OVER (PARTITION BY run_date, order_id, product_id ORDER BY doc_seq DESC, place DESC) = 1
)
SELECT order_id, product_id, user_id, date AS sale_date, quantity, total AS amount, run_date AS loaded_on,
    (SELECT count(*) FROM dds_dim_users d WHERE d.user_id = h.user_id)
        + (SELECT count(*) FROM users u WHERE u.user_id = h.user_id) AS user_versions
FROM lines l JOIN headers h USING (run_date, order_id) SEMI JOIN users USING (run_date, user_id)
SEMI JOIN extended_calendar USING (date) ANTI JOIN stored_lines USING (order_id, product_id)
WHERE product_id IN (SELECT product_id FROM dds_dim_products)
    OR product_id IN (SELECT product_id FROM taken_products p WHERE p.arrived_at < l.arrivals_end)
QUALIFY run_date = min(run_date) OVER (PARTITION BY order_id, product_id)
