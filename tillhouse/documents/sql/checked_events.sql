SELECT *, concat_ws(',',
    if(browser IS NULL, 'browser', NULL),
    if(device IN ('mobile', 'desktop', 'tablet'), NULL, 'device'),
    if(event_id IS NULL, 'event_id', NULL),
    if(event_type IN ('view_product', 'add_to_cart', 'remove_from_cart', 'start_checkout', 'purchase'),
        NULL, 'event_type'),
    if(page IS NULL, 'page', NULL),
    if(session_id IS NULL, 'session_id', NULL),
    if("timestamp" IS NULL, 'timestamp', NULL),
    if(user_id IS NULL, 'user_id', NULL)
) AS errors
FROM shop_events
