-- needs: checked_orders
WITH changes AS (
    FROM (SELECT DISTINCT order_id, doc_seq, status, arrived_at FROM checked_orders WHERE errors = '')
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY doc_seq)
), moves AS (
    SELECT order_id, lag(status) OVER history AS from_status, status AS to_status,
        (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER history)) / 3600e6 AS waited
    FROM changes
    WINDOW history AS (PARTITION BY order_id ORDER BY doc_seq)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(waited) AS avg_hours, max(waited) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
