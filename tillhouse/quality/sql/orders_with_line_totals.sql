-- needs: staged_orders, staged_order_items
SELECT o.*, count(total) AS line_count, coalesce(sum(total), 0)::DECIMAL(20, 2) AS lines_total
FROM staged_orders o LEFT JOIN staged_order_items USING (order_id)
GROUP BY ALL
