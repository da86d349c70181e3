-- needs: staged_events, staged_orders
SELECT event_id, e.user_id, "timestamp" AS checkout_at, order_id, created_at AS ordered_at
FROM staged_events e
LEFT JOIN staged_orders o ON o.user_id = e.user_id
    AND epoch_us(created_at) BETWEEN epoch_us("timestamp") AND epoch_us("timestamp") + epoch_us(INTERVAL 30 MINUTE)
WHERE event_type = 'start_checkout'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, order_id) = 1
