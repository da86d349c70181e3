-- needs: unloaded_lines, unloaded_events
SELECT 'sales' AS fact, order_id AS source_id, product_id, user_id, missing_date, missing_user, missing_product
FROM unloaded_lines
WHERE missing_date OR missing_user OR missing_product
UNION ALL
SELECT 'events', event_id, '', user_id, missing_date, missing_user, false
FROM unloaded_events
WHERE missing_date OR missing_user
