-- needs: staged_orders, staged_events
SELECT order_id, o.user_id, total_amount, event_id, referrer, "timestamp" AS touched_at
FROM staged_orders o
LEFT JOIN staged_events e ON e.user_id = o.user_id AND referrer <> ''
    AND epoch_us("timestamp") BETWEEN epoch_us(created_at) - epoch_us(INTERVAL 7 DAY) AND epoch_us(created_at)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, event_id DESC) = 1
