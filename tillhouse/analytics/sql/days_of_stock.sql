-- needs: staged_products, staged_orders, staged_order_items
SELECT product_id, category, stock, coalesce(sum(quantity), 0)::BIGINT AS recent_units,
    stock::DOUBLE * 14 / sum(quantity)::DOUBLE AS days_of_cover
FROM staged_products
LEFT JOIN (
    SELECT product_id, quantity
    FROM staged_order_items JOIN staged_orders USING (order_id)
    WHERE created_at BETWEEN TIMESTAMPTZ '2026-01-11 12:00:00+00' AND TIMESTAMPTZ '2026-01-25 12:00:00+00'
        AND status NOT IN ('cancelled', 'refunded')
) USING (product_id)
GROUP BY product_id, category, stock
