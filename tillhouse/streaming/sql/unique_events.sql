-- needs: first_events
SELECT event_id, * EXCLUDE (event_id, arrived_at) FROM first_events
