-- needs: checked_events
SELECT event_id, "timestamp", user_id, event_type, session_id
FROM checked_events
WHERE errors = '' AND epoch_us(arrived_at) - epoch_us("timestamp") BETWEEN 0 AND epoch_us(INTERVAL 60 MINUTE)
QUALIFY row_number() OVER (PARTITION BY event_id, "timestamp" ORDER BY arrived_at, doc_seq) = 1
