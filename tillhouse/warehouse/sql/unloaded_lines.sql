-- needs: staged_orders, staged_order_items, staged_users, extended_calendar, merged_products, stored_lines
SELECT order_id, product_id, user_id, (created_at AT TIME ZONE 'UTC')::DATE AS sale_date, quantity, total AS amount,
    sale_date NOT IN (SELECT date FROM extended_calendar) AS missing_date,
    user_id NOT IN (SELECT user_id FROM staged_users) AS missing_user,
    product_id NOT IN (SELECT product_id FROM merged_products) AS missing_product
FROM staged_order_items JOIN staged_orders USING (order_id) ANTI JOIN stored_lines USING (order_id, product_id)
