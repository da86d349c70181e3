SELECT * EXCLUDE (lines_pass, lines_total), concat_ws(',',
    if(created_at IS NULL, 'created_at', NULL),
    if(lines_pass, NULL, 'items'),
    if(regexp_full_match(order_id, 'ORD_[A-Z0-9]{12}'), NULL, 'order_id'),
    if(payment_method IN ('card', 'paypal', 'apple_pay', 'google_pay', 'crypto'), NULL, 'payment_method'),
    if(status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded'), NULL, 'status'),
    if(total_amount > 0 AND NOT isnan(total_amount)
        AND (lines_pass IS NOT TRUE OR abs(total_amount - lines_total) <= 0.01::DOUBLE), NULL, 'total_amount'),
    if(user_id IS NULL, 'user_id', NULL)
) AS errors
FROM (
    SELECT *,
        len(items) = len(list_filter(items, lambda i: i.product_id IS NOT NULL AND i.quantity BETWEEN 1 AND 100
            AND i.price > 0 AND NOT isnan(i.price) AND i.total > 0 AND NOT isnan(i.total))) AS lines_pass,
        list_reduce(list_prepend(0::DOUBLE, list_transform(items, lambda i: i.total)), lambda a, b: a + b)
            AS lines_total
    FROM shop_orders
)
