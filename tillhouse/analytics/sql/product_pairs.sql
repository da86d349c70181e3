-- needs: order_contents
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count FROM order_contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.order_count AS orders_a, b.order_count AS orders_b, count(*) / orders_a AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM order_contents) / (orders_a * orders_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 2
