-- needs: taken_orders
SELECT doc_seq, arrived_at, created_at, order_id, place, line.product_id, line.quantity,
    TRY_CAST(line.price::VARCHAR AS DECIMAL(10, 2)) AS price,
    TRY_CAST(line.total::VARCHAR AS DECIMAL(10, 2)) AS total
FROM (SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS place FROM taken_orders)
