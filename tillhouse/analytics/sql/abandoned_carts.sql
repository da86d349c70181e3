-- needs: staged_events
FROM (
    SELECT user_id, session_id, count(*) FILTER (event_type = 'add_to_cart') AS adds,
        count(*) FILTER (event_type = 'remove_from_cart') AS removes,
        max("timestamp") FILTER (event_type = 'add_to_cart') AS last_added_at
    FROM staged_events
    GROUP BY ALL
) c
WHERE adds > removes AND last_added_at <= TIMESTAMPTZ '2026-01-24 12:00:00+00' AND NOT EXISTS (
    FROM staged_events p
    WHERE p.user_id = c.user_id AND p.event_type = 'purchase'
        AND epoch_us(p."timestamp") - epoch_us(last_added_at) BETWEEN 0 AND epoch_us(INTERVAL 24 HOUR)
)
