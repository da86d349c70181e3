-- needs: first_events, taken_users
SELECT event_id, user_id, if(known_at IS NULL, 'waiting', 'loaded') AS state,
    if(known_at IS NULL, NULL, greatest(known_at, arrived_at)) AS ready_at, known_at > arrived_at AS waited
FROM first_events
LEFT JOIN (SELECT user_id, arg_min(arrived_at, doc_seq) AS known_at FROM taken_users GROUP BY ALL) USING (user_id)
