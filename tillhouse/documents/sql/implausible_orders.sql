SELECT doc_seq, order_id, concat_ws(',',
    if(user_id <> '', NULL, 'has_buyer'),
    if(len(items) > 0, NULL, 'has_lines'),
    if(len(items) = len(list_filter(items, lambda i: isfinite(i.price) AND isfinite(i.total)
        AND abs(i.total - i.price * i.quantity) <= 0.005::DOUBLE)), NULL, 'line_total'),
    if(created_at <= arrived_at, NULL, 'not_future')
) AS failed_rules
FROM shop_orders
WHERE failed_rules <> ''
