-- needs: order_contents
WITH twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS members
    FROM order_contents a JOIN order_contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY members) >= 5
), threes AS (
    SELECT s.order_id, list_append(s.members, product_id) AS grown
    FROM twos s JOIN order_contents c ON s.order_id = c.order_id AND s.members[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY grown) >= 5
), fours AS (
    SELECT s.order_id, list_append(s.grown, product_id)
    FROM threes s JOIN order_contents c ON s.order_id = c.order_id AND s.grown[3] < product_id
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size, count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
HAVING count(*) >= 5
