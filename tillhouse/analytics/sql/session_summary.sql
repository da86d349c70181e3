-- needs: staged_events
SELECT user_id, session_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS event_count,
    count(DISTINCT page) AS distinct_pages,
    first(page ORDER BY "timestamp", event_id) AS entry_page, last(page ORDER BY "timestamp", event_id) AS exit_page,
    first(device ORDER BY "timestamp", event_id) AS device, first(referrer ORDER BY "timestamp", event_id) AS referrer,
    bool_or(event_type = 'purchase') AS purchased
FROM staged_events
GROUP BY user_id, session_id
