-- needs: staged_events
SELECT session_date, device, count(*) AS sessions, count(*) FILTER (path LIKE '%view_product%') AS viewed,
    count(*) FILTER (path LIKE '%view_product%add_to_cart%') AS carted,
    count(*) FILTER (regexp_matches(path, 'view_product.*add_to_cart.*start_checkout')) AS checked_out,
    count(*) FILTER (regexp_matches(path, 'view_product.*add_to_cart.*start_checkout.*purchase')) AS purchased
FROM (
    SELECT (min("timestamp") AT TIME ZONE 'UTC')::DATE AS session_date,
        first(device ORDER BY "timestamp", event_id) AS device,
        string_agg(event_type, ' ' ORDER BY "timestamp", event_id) AS path
    FROM staged_events
    GROUP BY user_id, session_id
)
GROUP BY ALL
