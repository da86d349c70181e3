-- needs: staged_orders, staged_order_items
SELECT sale_sk, order_id, product_id, if(status IN ('cancelled', 'refunded'), 'delete', 'update') AS action,
    f.quantity AS old_quantity, f.amount AS old_amount,
    if(action = 'update', i.quantity, NULL) AS new_quantity, if(action = 'update', i.total, NULL) AS new_amount
FROM dds_fact_sales f
JOIN dds_dim_products USING (product_sk)
JOIN staged_orders USING (order_id)
LEFT JOIN staged_order_items i USING (order_id, product_id)
WHERE action = 'delete' OR i.quantity <> f.quantity OR i.total <> f.amount
